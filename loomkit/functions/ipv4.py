"""IPv4 addresses as 64-bit numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PART_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def ipv4_to_long(ip: Column | str) -> Column:
    """``a*256^3 + b*256^2 + c*256 + d`` of the first four '.'-separated parts.

    White space around a part is ignored, parts after the fourth are ignored
    and octets are not range-checked (``1.0.0.300`` is 16777516). NULL when the
    address is NULL, has fewer than four integer parts, or overflows.

    The address is referenced once: one split, then a fold over the first
    four parts. Catalyst copies a column's expression into every filter it
    pushes down, so an expression that mentions its input many times would
    repeat whatever produced that input (a log-line regex, say) as often.
    """
    ip = F.col(ip) if isinstance(ip, str) else ip
    parts = F.slice(F.split(ip, r"\.", 5), 1, 4)
    start = F.struct(F.lit(0).cast("bigint").alias("v"), F.lit(0).alias("n"))

    def step(acc: Column, part: Column) -> Column:
        number = F.when(part.rlike(_PART_PATTERN), F.regexp_replace(part, r"\s", "").try_cast("bigint"))
        return F.struct(
            F.try_add(F.try_multiply(acc["v"], F.lit(256).cast("bigint")), number).alias("v"),
            (acc["n"] + 1).alias("n"),
        )

    return F.aggregate(parts, start, step, lambda acc: F.when(acc["n"] == 4, acc["v"]))
