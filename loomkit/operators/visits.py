"""How visitors move through a site and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.operators.weblog import request_day, request_instant


def visitor_retention(log: DataFrame) -> DataFrame:
    """Per day on which visitors were first seen, how many of them came on each later day.

    ``share`` is their part of all visitors with that ``first_day``. A visitor is a
    client address. Repeats are combined before the shuffle, so a visitor has one
    row per day, however busy.
    """
    visits = log.select("ipAddress", request_day("serverTime").alias("day")).distinct().where("day IS NOT NULL")
    visits = visits.withColumn("first_day", F.min("day").over(Window.partitionBy("ipAddress")))
    counts = visits.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after")).agg(F.count(F.lit(1)).alias("visitors"))
    everyone = F.max("visitors").over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("visitors") / everyone)


def next_requests(log: DataFrame, gap_seconds: int = 1800, slot_seconds: int = 60) -> DataFrame:
    """``response_class`` and ``path`` of each request and the ``next_path`` of the same visitor.

    The last request before a pause of more than ``gap_seconds`` has none. Requests
    of a visitor are put in order inside short slots of time, so a crawler's are
    dealt to many tasks. The last request of a slot is followed by the first one of
    the visitor's next slot; for that, a visitor has one row per slot.
    """
    requests = log.select(
        "ipAddress",
        F.unix_seconds(request_instant("serverTime")).alias("ts"),
        "line_id",
        F.concat((F.col("responseCode") / 100).cast("int").cast("string"), F.lit("xx")).alias("response_class"),
        F.col("endpoint").alias("path"),
    ).withColumn("slot", F.floor(F.col("ts") / slot_seconds))
    in_slot = Window.partitionBy("ipAddress", "slot").orderBy("ts", "line_id")
    own, following = F.struct("ts", "response_class", "path"), F.struct("ts", "path")
    ordered = requests.select(
        "ipAddress", "slot", "line_id", own.alias("own"),
        F.lead(following).over(in_slot).alias("next"),
        F.lag("ts").over(in_slot).isNull().alias("is_first"),
    )
    place = F.struct("own.ts", "line_id")
    # both uses keep the window, so they share its shuffle and the log is parsed once
    ends = ordered.where("is_first OR next IS NULL").groupBy("ipAddress", "slot")
    slots = ends.agg(F.min_by("own", place).alias("first"), F.max_by("own", place).alias("last"))
    across = F.lead("first").over(Window.partitionBy("ipAddress").orderBy("slot"))
    borders = slots.select(F.col("last").alias("own"), F.struct(across["ts"].alias("ts"), across["path"].alias("path")).alias("next"))
    # requests without a readable time drop out here: they have no difference
    pairs = ordered.select("own", "next").union(borders).where(F.col("next.ts") - F.col("own.ts") <= gap_seconds)
    return pairs.select("own.response_class", "own.path", F.col("next.path").alias("next_path"))


def endpoint_paths(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """The path that follows most often after each path, by the class of the first answer.

    ``next_count`` is how often it follows, ``all_count`` how often any path does.
    Ties go to the smallest path.
    """
    counts = next_requests(log, gap_seconds).groupBy("response_class", "path", "next_path").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("n"), "next_path"))
    found = counts.groupBy("response_class", "path").agg(best.alias("best"), F.sum("n").alias("all_count"))
    return found.select("response_class", "path", "best.next_path", (-F.col("best.n")).alias("next_count"), "all_count")
