"""Batch jobs and queries.

Each is a function that takes ``(spark, source)`` and returns a DataFrame. ``source`` is a directory
of Parquet tables, or a ``Tables`` instance for catalog tables and DataFrames. Jobs that write
results also take ``output_dir``; if it is omitted, they use a temporary directory that exists for
the lifetime of the application.
"""
