"""A clean region table out of overlapping ranges, in which every number has one region.

The number line has blocks of 1, 2, 4, 8 and more numbers, each inside one of
the next size. A range is made of at most two blocks of every size, and a block
keeps only the greatest range that uses it. What covers a number best is then
the greatest of the blocks around it, one for each size: an equi-join, whose
work grows with the ranges and not with their overlaps.

Regions can change only where a range starts or has just ended. Comparing the
numbers on both sides of these places gives all starts and ends of regions, and
the first start belongs to the first end, the second to the second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.context import stored
from loomkit.operators.geo import valid_ranges
from loomkit.operators.relational import with_position

LAST_NUMBER = 2**63 - 1


def best_blocks(ranges: DataFrame) -> DataFrame:
    """The greatest range ``best`` of every block (``size_bits``, ``block``) that a range is made of."""
    start, end = F.col("long_ip_start"), F.col("long_ip_end")
    width = end.cast("double") - start.cast("double") + 1
    sizes = F.explode(F.sequence(F.lit(0), F.least(F.floor(F.log2(width)) + 1, F.lit(62)).cast("int")))
    sized = ranges.withColumn("size_bits", sizes)
    # the first and last block of a size that lie wholly inside the range
    inner = "shiftleft(1L, size_bits) - 1"
    first = F.expr(f"shiftright(long_ip_start, size_bits) + if(long_ip_start & ({inner}) = 0, 0, 1)")
    last = F.expr(f"shiftright(long_ip_end, size_bits) - if(long_ip_end & ({inner}) = {inner}, 0, 1)")
    # all others of this size lie in larger ones
    alone = F.array(F.when(F.expr("first & 1 = 1"), F.col("first")), F.when(F.expr("last & 1 = 0"), F.col("last")))
    blocks = sized.withColumn("first", first).withColumn("last", last).where("first <= last")
    one_range = F.struct("long_ip_start", "long_ip_end", "country", "province")
    return (
        blocks.select("size_bits", F.explode(F.array_compact(alone)).alias("block"), one_range.alias("range"))
        .groupBy("size_bits", "block")
        .agg(F.max("range").alias("best"))
    )


def region_changes(ranges: DataFrame) -> DataFrame:
    """Numbers ``cut`` at which the region changes, with the regions ``before`` and ``here`` (NULL in a gap)."""
    blocks = stored(best_blocks(ranges), "range-blocks")
    sizes = [row["size_bits"] for row in blocks.select("size_bits").distinct().collect()]
    after = F.when(F.col("long_ip_end") < LAST_NUMBER, F.col("long_ip_end") + 1)
    cuts = ranges.select(F.explode(F.array("long_ip_start", after)).alias("cut")).where("cut IS NOT NULL").distinct()
    asked = cuts.select("cut", F.explode(F.array(F.lit(True), F.lit(False))).alias("is_here"))
    asked = asked.withColumn("number", F.when(F.col("is_here"), F.col("cut")).otherwise(F.col("cut") - 1))
    asked = asked.withColumn("size_bits", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")))
    found = asked.withColumn("block", F.expr("shiftright(number, size_bits)")).join(blocks, ["size_bits", "block"], "left")

    def region(is_here: bool) -> Column:
        best = F.max(F.when(F.col("is_here") == is_here, F.col("best")))
        return F.when(best.isNotNull(), F.struct(best["country"].alias("country"), best["province"].alias("province")))

    sides = found.groupBy("cut").agg(region(False).alias("before"), region(True).alias("here"))
    return sides.where(~F.col("before").eqNullSafe(F.col("here")))


def flatten_ranges(ranges: DataFrame) -> DataFrame:
    """Longest runs of numbers with one ``country`` and ``province``, without overlaps.

    Where ranges overlap, the greatest ``(long_ip_start, long_ip_end, country,
    province)`` counts, NULL being lowest. Inverted ranges and those with a NULL
    bound cover nothing.
    """
    changes = stored(region_changes(valid_ranges(ranges)), "region-changes")
    starts = changes.where("here IS NOT NULL").select(F.col("cut").alias("long_ip_start"), "here.country", "here.province")
    ends = changes.where("before IS NOT NULL").select((F.col("cut") - 1).alias("long_ip_end"))
    starts, ends = with_position(starts, [F.col("long_ip_start")]), with_position(ends, [F.col("long_ip_end")])
    # a region that reaches the last number of all has no change after it
    end = F.coalesce("long_ip_end", F.lit(LAST_NUMBER))
    return starts.join(ends, "pos", "left").select("long_ip_start", end.alias("long_ip_end"), "country", "province")
