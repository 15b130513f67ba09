"""Loading log lines as they arrive into a table by day, with a quarantine for the rest.

One stream feeds both tables. A trigger parses its lines once and stores them in
either table under its own number, the column ``load``. If the job stops between
the two writes, the next start delivers the same trigger again, which replaces
what it had written. So every line is in exactly one of the tables, once,
however the lines arrive. A pair of tables belongs to one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loomkit.operators.weblog import LOG_FIELDS, with_request_day

_FIELDS = ", ".join(f"{name} {kind}" for name, _, kind in LOG_FIELDS)
LOADED = f"line_id bigint, {_FIELDS}, day date, load bigint"
QUARANTINED = "line_id bigint, value string, load bigint"


def store_load(rows: DataFrame, load: int, schema: str, table: str) -> None:
    """Puts a trigger's rows into a table; a repeated ``load`` replaces its own ones.

    Small partitions are merged and large ones split before the write, so a day
    gets few files from each trigger.
    """
    partitions = [name for name in ("day", "load") if name in [c.split()[0] for c in schema.split(", ")]]
    names = [c.split()[0] for c in schema.split(", ")]
    rows = rows.withColumn("load", F.lit(load).cast("bigint")).select(*names)
    rows = rows.hint("rebalance", *[F.col(p) for p in partitions])
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(table)


def load_lines(parsed: DataFrame, load: int, table: str) -> None:
    """Files usable lines under the day of their request."""
    store_load(parsed.where("day IS NOT NULL"), load, LOADED, table)


def quarantine_lines(parsed: DataFrame, load: int, table: str) -> None:
    """Keeps unusable lines as they came."""
    store_load(parsed.where("day IS NULL"), load, QUARANTINED, table)


def log_ingest_writer(lines: DataFrame, table: str, quarantine: str, checkpoint: str) -> DataStreamWriter:
    """Loads a stream of ``line_id`` and ``value`` into ``table`` and ``quarantine``."""
    spark = lines.sparkSession
    for schema, path, partitions in ((LOADED, table, ["day", "load"]), (QUARANTINED, quarantine, ["load"])):
        # makes the tables readable before the first line arrives
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*partitions).parquet(path)

    def write(batch: DataFrame, load: int) -> None:
        parsed = with_request_day(batch.select("line_id", "value")).persist()
        try:
            load_lines(parsed, load, table)
            quarantine_lines(parsed, load, quarantine)
        finally:
            parsed.unpersist()

    return lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def read_loaded_lines(spark: SparkSession, table: str) -> DataFrame:
    """All loaded lines: ``line_id``, ``day`` and the eleven fields."""
    return spark.read.schema(LOADED).parquet(table).select("line_id", "day", *[name for name, _, _ in LOG_FIELDS])


def read_quarantined_lines(spark: SparkSession, quarantine: str) -> DataFrame:
    """All lines that could not be used, unchanged."""
    return spark.read.schema(QUARANTINED).parquet(quarantine).select("line_id", "value")
