"""Reading text, delimited and JSON records, and catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.functions.text import parse_int, split_fields

# Person records: id, name, age by position.
PERSON_FIELDS = (("id", "string"), ("name", "string"), ("age", "int"))

# Score records in JSON lines.
SCORE_FIELDS = (("name", "string"), ("classNum", "bigint"), ("score", "bigint"))


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of the text files under ``path``, blank lines kept.

    Only a line feed ends a line; a carriage return is part of it.
    """
    return spark.read.text(path, lineSep="\n")


def _typed(field: Column, kind: str) -> Column:
    if kind == "string":
        return field
    if kind == "int":
        return parse_int(field)
    if kind == "bigint":
        return F.when(
            field.rlike(r"^\s*[+-]?[0-9]+\s*$"),
            F.regexp_replace(field, r"\s", "").try_cast("bigint"),
        )
    return field.try_cast(kind)


def parse_delimited(
    lines: DataFrame,
    sep: str,
    fields: Sequence[tuple[str, str]] = PERSON_FIELDS,
    value: str = "value",
    keep: Sequence[str] = ("line_id",),
    null_marker: str | None = None,
) -> DataFrame:
    """Split each line on ``sep`` and type its fields by position.

    No header and no quoting: quotes are ordinary characters. Missing fields
    are NULL, extra fields are ignored, numbers that do not parse are NULL.
    ``null_marker`` (for example ``\\N``) reads as NULL in any column.
    """
    parts = split_fields(value, sep)
    cols = [F.col(c) for c in keep if c in lines.columns]
    for i, (name, kind) in enumerate(fields):
        piece = F.get(F.col("_fields"), i)
        if null_marker is not None:
            piece = F.when(piece != F.lit(null_marker), piece)
        cols.append(_typed(piece, kind).alias(name))
    return lines.withColumn("_fields", parts).select(*cols)


def scan_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    fields: Sequence[tuple[str, str]] = PERSON_FIELDS,
) -> DataFrame:
    """Delimited text files under ``path`` as typed rows (see :func:`parse_delimited`)."""
    return parse_delimited(scan_text(spark, path), sep, fields, keep=())


def parse_json_records(
    lines: DataFrame,
    fields: Sequence[tuple[str, str]] = SCORE_FIELDS,
    value: str = "value",
    keep: Sequence[str] = ("line_id",),
) -> DataFrame:
    """JSON-lines records with a strict schema, plus ``malformed``.

    Blank lines give no row. A field that is missing, JSON null or of another
    JSON type (``"85"`` or ``80.5`` for an integer) is NULL on its own; other
    keys are ignored. ``malformed`` is true when the line is not one JSON
    object, and then every field is NULL. The line is parsed once into a
    variant and each field is type-checked natively.
    """
    doc = F.try_parse_json(F.col(value))
    # the parser ignores what follows a complete value, so the line must also
    # be valid where more text would break the syntax
    alone = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"v":'), value, F.lit("}"))
    ).isNotNull()
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False)) & alone
    cols = [F.col(c) for c in keep if c in lines.columns]
    json_kinds = {"string": "STRING", "bigint": "BIGINT", "int": "BIGINT", "double": "DOUBLE", "boolean": "BOOLEAN"}
    for name, kind in fields:
        path = f"$.{name}"
        node = F.variant_get(doc, path, "variant")
        cols.append(
            F.when(
                is_object & (F.schema_of_variant(node) == json_kinds[kind]),
                F.try_variant_get(doc, path, kind),
            ).alias(name)
        )
    cols.append((~is_object).alias("malformed"))
    return lines.filter(F.col(value).rlike(r"\S")).select(*cols)


def scan_json(
    spark: SparkSession, path: str, fields: Sequence[tuple[str, str]] = SCORE_FIELDS
) -> DataFrame:
    """JSON-lines files under ``path`` (see :func:`parse_json_records`)."""
    return parse_json_records(scan_text(spark, path), fields, keep=())


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table, optionally database-qualified."""
    return spark.table(name)


#: Keeps NULL, empty text, quotes, line ends and outer blanks apart in a text table.
TEXT_TABLE = {
    "nullValue": r"'\\N'",
    "escape": "'\"'",
    "lineSep": r"'\n'",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def load_delimited_table(
    spark: SparkSession,
    name: str,
    path: str,
    sep: str = ",",
    fields: Sequence[tuple[str, str]] = PERSON_FIELDS,
) -> DataFrame:
    """Create the delimited text table ``name`` and load the delimited text under ``path`` into it.

    Creation fails when the table exists. Loading reads the text as a
    delimited-text table would: split on every ``sep``, quotes ordinary,
    missing fields NULL, extra fields ignored, ``\\N`` NULL in any column and
    unparsable numbers NULL. The table's own files say the same in a form that
    every CSV reader understands. Returns the table read back.
    """
    columns = ", ".join(f"`{n}` {k}" for n, k in fields)
    options = ", ".join(f"{option} {value}" for option, value in {"sep": f"'{sep}'", **TEXT_TABLE}.items())
    spark.sql(f"CREATE TABLE {name} ({columns}) USING csv OPTIONS ({options})")
    rows = parse_delimited(scan_text(spark, path), sep, fields, keep=(), null_marker="\\N")
    rows.write.insertInto(name)
    return spark.table(name)
