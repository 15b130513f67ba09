"""The graph of videos and the related videos that their records name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.context import stored
from loomkit.functions.text import split_fields
from loomkit.operators.cleaning import CATEGORY_INDEX, VIDEO_FIELDS

DAMPING = 0.85


def newest_videos(lines: DataFrame, value: str = "value", order_by: str = "line_id") -> DataFrame:
    """The newest complete record of every video: ``video_id``, ``category`` and ``related``.

    ``related`` holds each other id that the record names once. The category has
    lost its spaces. Records without an id are left out.
    """
    # explodes an array of at most one record: a filter on the split would be pushed below it and split every line twice
    complete = F.filter(F.array(split_fields(value, "\t")), lambda f: F.size(f) >= VIDEO_FIELDS)
    rows = lines.select(F.col(order_by).alias("_order"), F.explode(complete).alias("_f"))
    newest = rows.groupBy(F.get("_f", F.lit(0)).alias("video_id")).agg(F.max_by("_f", "_order").alias("_f"))
    named = F.array_distinct(F.slice("_f", VIDEO_FIELDS + 1, F.greatest(F.size("_f") - VIDEO_FIELDS, F.lit(0))))
    return newest.where("video_id != ''").select(
        "video_id",
        F.replace(F.get("_f", F.lit(CATEGORY_INDEX)), F.lit(" "), F.lit("")).alias("category"),
        F.filter(named, lambda other: (other != "") & (other != F.col("video_id"))).alias("related"),
    )


def video_category_links(videos: DataFrame) -> DataFrame:
    """How many links lead from each category to each other, and their share of all links of the first.

    ``to_category`` is NULL for links to ids without a record. Links are counted
    per linked id before the join, so a popular video costs one row per category.
    """
    links = videos.select(F.col("category").alias("from_category"), F.explode("related").alias("video_id"))
    links = links.groupBy("from_category", "video_id").agg(F.count(F.lit(1)).alias("n"))
    known = videos.select("video_id", F.col("category").alias("to_category"))
    counts = links.join(known, "video_id", "left").groupBy("from_category", "to_category").agg(F.sum("n").alias("links"))
    every = F.sum("links").over(Window.partitionBy("from_category"))
    return counts.withColumn("share", F.col("links") / every)


def video_link_rank(videos: DataFrame, damping: float = DAMPING, tolerance: float = 1e-4) -> DataFrame:
    """Ranks videos by the links that lead to them: ``video_id``, ``links_in`` and ``link_rank``.

    A video passes ``damping`` of its rank on to the videos it links to, in equal
    parts; one without links passes it on to all. The remainder is dealt out
    evenly, so the ranks sum to 1. Rounds go on until no rank changes by more than
    the share ``tolerance`` of itself. Only links to videos with a record count.

    Every round is one join with the adjacency lists and one sum that combines
    before its shuffle, however many links lead to a video. Its result is stored,
    so no round is repeated. Rounds know videos by number, and links are counted
    once after them, so a link costs few bytes in each shuffle.
    """
    videos = stored(videos.select(F.monotonically_increasing_id().alias("video"), "video_id", "related"), "videos")
    n = videos.count()
    named = videos.select(F.col("video").alias("source"), F.explode("related").alias("video_id"))
    linked = named.join(videos.select("video", "video_id"), "video_id")
    links = stored(linked.groupBy("source").agg(F.collect_list("video").alias("targets")), "video-links")

    def passed_on(givers: DataFrame) -> DataFrame:
        parts = givers.select(F.explode("targets").alias("video"), (F.col("rank") / F.size("targets")).alias("part"))
        return stored(parts.groupBy("video").agg(F.sum("part").alias("passed")), "passed-ranks")

    # a video without incoming links has the rank ``base``, any other one ``base + damping * passed``
    base, passed, change = 1 / max(n, 1), passed_on(links.withColumn("rank", F.lit(1 / max(n, 1)))), 1.0
    old_base, old = base, passed.withColumn("passed", F.lit(0.0))
    while True:
        total = passed.agg(F.sum("passed")).first()[0] or 0.0
        base = (1 - damping + damping * (1 - total)) / max(n, 1)
        before = old.select("video", (old_base + damping * F.col("passed")).alias("before"))
        rank = base + damping * F.col("passed")
        change = passed.join(before, "video").agg(F.max(F.abs(rank - F.col("before")) / rank)).first()[0] or 0.0
        if max(change, abs(base - old_base) / base) <= tolerance:
            break
        old_base, old = base, passed
        ranks = passed.select(F.col("video").alias("source"), rank.alias("rank"))
        passed = passed_on(links.join(ranks, "source", "left").withColumn("rank", F.coalesce("rank", F.lit(base))))
    links_in = links.select(F.explode("targets").alias("video")).groupBy("video").agg(F.count(F.lit(1)).alias("links_in"))
    return videos.join(passed, "video", "left").join(links_in, "video", "left").select(
        "video_id",
        F.coalesce("links_in", F.lit(0)).alias("links_in"),
        (base + damping * F.coalesce("passed", F.lit(0.0))).alias("link_rank"),
    )
