"""Structured Streaming jobs that incrementally update stored tables.

Market data corrections arrive months late, so no watermark could safely evict a key. The run
monitor keeps each run's equity curve in Spark's state store. Jobs whose state is also read
downstream store it in Parquet, laid out so that a batch reads and rewrites only the affected data.
"""
