"""Batch jobs. Each takes a session and an input directory and returns a DataFrame.

A job that persists tables also takes ``output_dir``; by default it writes to a new directory under
``spark.checkpoint.dir``. Each module has a matching ``*_sql`` module with independently written
DuckDB reference queries for the tests to compare against.
"""
