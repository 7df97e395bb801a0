"""Named queries: functions of ``(spark, data_dir)`` that read the fleet's Parquet tables from a directory.

Each ``*_sql`` module holds the DuckDB reference queries that tests compare its sibling module against.
"""
