"""Cleaning ragged delimited records: video rows and user rows to cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.functions.text import split_fields
from loomkit.sinks.files import add_empty_text_files, text_files

VIDEO_FIELDS = 9  # fixed fields of a video record; the rest are related ids
CATEGORY_INDEX = 3


def filter_complete_records(
    lines: DataFrame, sep: str = "\t", min_fields: int = VIDEO_FIELDS, value: str = "value"
) -> DataFrame:
    """Rows whose line has at least ``min_fields`` fields (trailing empties do not count)."""
    return lines.filter(F.size(split_fields(value, sep)) >= min_fields)


def normalize_video_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """Rewrite complete video records.

    Spaces (U+0020) leave the category field; the nine fixed fields are each
    followed by one tab; related ids are joined with ``&``. So a nine-field
    record ends in a tab and empty inner related ids remain (``r1&&r3``).
    """
    fields = split_fields(value, "\t")
    complete = lines.withColumn("_f", fields).filter(F.size("_f") >= VIDEO_FIELDS)
    f = F.col("_f")
    fixed = F.concat(
        F.slice(f, 1, CATEGORY_INDEX),
        F.array(F.replace(F.get(f, CATEGORY_INDEX), F.lit(" "), F.lit(""))),
        F.slice(f, CATEGORY_INDEX + 2, VIDEO_FIELDS - CATEGORY_INDEX - 1),
    )
    related = F.slice(f, VIDEO_FIELDS + 1, F.greatest(F.size(f) - VIDEO_FIELDS, F.lit(0)))
    text = F.concat(F.array_join(fixed, "\t"), F.lit("\t"), F.array_join(related, "&"))
    return complete.withColumn(value, text).drop("_f")


def clean_video_job(lines: DataFrame, path: str, files: int = 7, value: str = "value") -> DataFrame:
    """Whole cleaning job: drop incomplete records, normalise, write ``files`` sorted text files.

    Lines are dealt out evenly, so a line that repeats often fills no file of
    its own, and sorted within each file. Files that get no line are empty. The
    target folder must not exist. Returns the normalised lines.
    """
    cleaned = normalize_video_records(lines.select(value), value)
    (
        cleaned.repartition(files)
        .sortWithinPartitions(value)
        .write.mode("errorifexists")
        .text(path)
    )
    add_empty_text_files(lines.sparkSession, path, files - len(text_files(lines.sparkSession, path)))
    return cleaned


# User records: row key, then (family, qualifier) of the four cells in field order.
USER_CELLS = (("f1", "gender"), ("f1", "age"), ("f2", "position"), ("f2", "code"))


def user_cells(lines: DataFrame, sep: str = "::", order_by: str = "line_id", value: str = "value") -> DataFrame:
    """Wide-column cells ``row_key, family, qualifier, value`` of user records.

    Lines with fewer than five fields are skipped, extra fields ignored. When
    a row key repeats, the line with the greatest ``order_by`` wins (the
    newest), found with ``max_by``, which combines map-side, so a hot row key is
    not gathered in one place. Only the winning lines are made into cells.
    """
    fields = split_fields(value, sep)
    # keep complete lines by exploding a zero- or one-element array: a filter
    # on the split would be pushed below it and split every line twice
    complete = F.filter(F.array(fields), lambda f: F.size(f) >= 1 + len(USER_CELLS))
    rows = lines.select(F.col(order_by).alias("_order"), F.explode(complete).alias("_f"))
    cells = F.array(
        *[
            F.struct(
                F.lit(fam).alias("family"),
                F.lit(qual).alias("qualifier"),
                F.get(F.col("_f"), i + 1).alias("value"),
            )
            for i, (fam, qual) in enumerate(USER_CELLS)
        ]
    )
    newest = rows.groupBy(F.get(F.col("_f"), 0).alias("row_key")).agg(F.max_by("_f", "_order").alias("_f"))
    return newest.select("row_key", F.inline(cells))


def write_wide_cells(cells: DataFrame, path: str) -> None:
    """Store cells as a table partitioned by column family, clustered by row key."""
    (
        cells.repartition("family", "row_key")
        .sortWithinPartitions("row_key", "qualifier")
        .write.mode("errorifexists")
        .partitionBy("family")
        .parquet(path)
    )


def video_category_views(lines: DataFrame, value: str = "value") -> DataFrame:
    """Per normalised category of complete records: videos, total views and
    mean rating (unparsable numbers are left out)."""
    f = split_fields(value, "\t")
    complete = lines.select(f.alias("_f")).filter(F.size("_f") >= VIDEO_FIELDS)
    category = F.replace(F.get(F.col("_f"), CATEGORY_INDEX), F.lit(" "), F.lit(""))
    views = F.get(F.col("_f"), 5).try_cast("bigint")
    rating = F.get(F.col("_f"), 6).try_cast("double")
    return complete.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum(views).cast("bigint").alias("views"),
        F.avg(rating).alias("mean_rating"),
    )
