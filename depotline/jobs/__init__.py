"""Entry points: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the raw tables as ``<name>.parquet``. The jobs read only
the tables they need; Spark prunes columns and pushes filters into the scans.
"""
