"""Derived tables: staging, dimensions, visits and the daily usage fact table."""
