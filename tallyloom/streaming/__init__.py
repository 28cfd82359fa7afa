"""Streaming jobs that update tables from Parquet files in a landing zone, one subfolder per feed.

No job drops late data, and results do not depend on how rows are split into micro-batches.
"""
