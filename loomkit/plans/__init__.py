"""Whole jobs over a folder of Parquet tables.

Each public job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a DataFrame. Where a job's result
can be stated in plain SQL, the statement sits beside it as a module constant
(DuckDB dialect, over views named after the tables) and the tests compare the
two.
"""
