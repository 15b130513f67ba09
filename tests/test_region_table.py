"""Flattened ranges against a table of every single number, and against address lookups."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from loomkit.operators import geo
from loomkit.operators.region_table import LAST_NUMBER, best_blocks, flatten_ranges

SCHEMA = "long_ip_start bigint, long_ip_end bigint, country string, province string"


def flattened(spark, rows) -> list[tuple]:
    return sorted(tuple(r) for r in flatten_ranges(spark.createDataFrame(rows, SCHEMA)).collect())


def by_number(rows) -> list[tuple]:
    """The same for small numbers, one number at a time."""
    lowest = lambda text: (text is not None, (text or "").encode())
    runs = []
    for number in range(300):
        over = [r for r in rows if None not in r[:2] and r[0] <= number <= r[1]]
        if over:
            region = max(over, key=lambda r: (r[0], r[1], lowest(r[2]), lowest(r[3])))[2:]
            if runs and runs[-1][1] == number - 1 and runs[-1][2:] == region:
                runs[-1] = (runs[-1][0], number, *region)
            else:
                runs.append((number, number, *region))
    return runs


def test_every_number_has_the_region_of_its_greatest_range(spark):
    rng = random.Random(6)
    names = [None, "", "A", "B", "é"]
    for n in (1, 5, 40):
        rows = []
        for _ in range(n):
            start = rng.randrange(250)
            rows.append((start, start + rng.choice([-1, 0, 1, 6, 7, 8, 40]), rng.choice(names), rng.choice(names)))
        rows += [rows[0], (None, 5, "X", "x"), (5, None, "X", "x")]
        assert flattened(spark, rows) == by_number(rows), rows


def test_nested_touching_and_open_ended_ranges(spark):
    assert flattened(spark, [(1, 9, "A", None), (4, 6, "B", None)]) == [(1, 3, "A", None), (4, 6, "B", None), (7, 9, "A", None)]
    assert flattened(spark, [(1, 3, "A", "p"), (4, 6, "A", "p"), (8, 9, "A", "p")]) == [(1, 6, "A", "p"), (8, 9, "A", "p")]
    assert flattened(spark, [(7, LAST_NUMBER, "A", None), (20, 30, None, None)]) == [
        (7, 19, "A", None), (20, 30, None, None), (31, LAST_NUMBER, "A", None)]
    assert flattened(spark, [(9, 1, "A", None)]) == []


def test_addresses_keep_the_country_of_a_lookup(spark, sf_tiny):
    ranges = spark.read.parquet(f"{sf_tiny}/ip_ranges.parquet")
    logins = spark.read.parquet(f"{sf_tiny}/logins.parquet").select("ip").distinct()
    flat = flatten_ranges(ranges)
    assert flat.count() > 20
    before = {r["ip"]: r["country"] for r in geo.lookup_ip_country(logins, "ip", ranges).collect()}
    assert before == {r["ip"]: r["country"] for r in geo.lookup_ip_country(logins, "ip", flat).collect()}


def test_wide_ranges_stay_few_blocks(spark):
    wide = spark.createDataFrame([(i, 2**40 + i, "A", None) for i in range(1000)], SCHEMA)
    assert best_blocks(wide).count() < 5000
    assert flatten_ranges(wide).agg(F.count("*"), F.min("long_ip_start"), F.max("long_ip_end")).first()[:] == (1, 0, 2**40 + 999)
