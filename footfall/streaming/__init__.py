"""Structured Streaming jobs that update tables incrementally as events arrive.

Gate events can arrive weeks late, and most of these tables must still include them, so no
watermark could safely evict state from Spark's state store. State is kept in day-partitioned
warehouse tables instead. Each micro-batch looks up only the affected keys and appends only its changes.
"""
