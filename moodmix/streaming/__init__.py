"""Structured Streaming jobs.

By default a job processes all available data in micro-batches and then returns its table. Rerun it
with the same output folder to process new files or resume after an interruption; pass ``every`` to
keep it running.

Results are unaffected by duplicates or late arrival, with no limit on lateness. Spark's RocksDB
state store holds at most one row per user or location. All history is kept in date-partitioned
tables, and each micro-batch reads only the partitions relevant to its rows.
"""
