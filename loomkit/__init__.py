"""loomkit: log, table and stream analytics expressed as Spark DataFrame jobs.

The package is organised by what a module does:

* ``loomkit.functions`` - Column expressions (splitting, IPv4 numbers, case).
* ``loomkit.sources`` / ``loomkit.sinks`` - reading and writing files, catalog
  tables and JDBC databases.
* ``loomkit.operators`` - table operators (web-log parsing and reports, range
  joins, record cleaning, relational and keyed basics).
* ``loomkit.plans`` - whole jobs over a folder of Parquet tables, one function
  per job taking ``(spark, tables_dir)``.
* ``loomkit.streaming`` - Structured Streaming counts, state and offsets.
"""

__version__ = "0.1.0"
