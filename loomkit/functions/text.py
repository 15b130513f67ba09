"""Splitting text the way line-oriented jobs split it.

Log, record and token jobs split with Java's ``String.split`` rules: pieces
between separators, empty pieces at the start or inside kept, empty pieces at
the end dropped, and an empty line giving one empty piece. Spark's ``split``
keeps trailing empty pieces and turns an empty string into an empty array, so
the helpers here correct both while staying native Column expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: Column | str, sep: str) -> Column:
    """Array of fields of ``text`` split on the literal separator ``sep``.

    NULL text gives NULL. Single-character separators take a fast path: a
    trailing run of separators is trimmed before splitting.
    Longer separators can overlap themselves (``a:::`` on ``::`` gives
    ``["a", ":"]``), so trailing empty pieces are dropped after the split.
    """
    if not sep:
        raise ValueError("separator must be non-empty")
    text = _col(text)
    quoted = re.escape(sep)
    if len(sep) == 1:
        trimmed = F.rtrim(text, F.lit(sep))
        parts = F.split(trimmed, quoted, -1)
        # a non-empty line made only of separators has no fields; an empty
        # line has one empty field
        return (
            F.when(text == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(parts)
        )
    parts = F.split(text, quoted, -1)
    last_filled = F.array_position(
        F.reverse(F.transform(parts, lambda p: p != "")), True
    )
    keep = F.when(last_filled == 0, F.lit(0)).otherwise(
        F.size(parts) - last_filled + 1
    )
    return F.when(text == "", F.array(F.lit(""))).otherwise(
        F.slice(parts, 1, keep)
    )


def first_field(text: Column | str, sep: str = " ") -> Column:
    """Text before the first ``sep``, or the whole text when there is none."""
    return F.substring_index(_col(text), sep, 1)


_INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def parse_int(text: Column | str) -> Column:
    """Strict integer parse: optional white space, optional sign, digits.

    Anything else, including ``\\N`` and values outside the int range, is NULL.
    """
    text = _col(text)
    return F.when(
        text.rlike(_INT_PATTERN), F.regexp_replace(text, r"\s", "").try_cast("int")
    )
