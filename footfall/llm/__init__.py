"""Text corpus preparation for training: filtering, deduplication, mixing, tokenization and packing.

Nothing else in the library imports this package.
"""
