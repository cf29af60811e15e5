"""Ready-to-run queries: functions that take ``(spark, data_dir)`` and read a folder of Parquet tables.

Where a query can be expressed in SQL, the adjacent ``<QUERY>_SQL`` constant is a reference implementation
in DuckDB's dialect. It omits the optimizations for distributed execution, and the tests compare the two.
"""
