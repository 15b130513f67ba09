"""Splitting, integer parsing and IPv4 numbers."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from loomkit.functions.ipv4 import ipv4_to_long
from loomkit.functions.text import parse_int, split_fields


def java_split(s: str | None, sep: str):
    """Java String.split with a literal separator: trailing empties dropped."""
    if s is None:
        return None
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _split(spark, values, sep):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(split_fields("s", sep)).collect()]


def test_known_splits(spark):
    assert _split(spark, ["a,,b,,", "", ",,", ",a", None, "a,,\n"], ",") == [
        ["a", "", "b"], [""], [], ["", "a"], None, ["a", "", "\n"]
    ]
    assert _split(spark, ["a:::", "a::::", "::", "1::M::45::11::56281::"], "::") == [
        ["a", ":"], ["a"], [], ["1", "M", "45", "11", "56281"]
    ]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="ab,: \t", max_size=12), min_size=1, max_size=20))
def test_split_matches_java_rules(spark, values):
    for sep in (",", "::", "\t"):
        assert _split(spark, values, sep) == [java_split(v, sep) for v in values]


def test_parse_int(spark):
    values = [" 12 ", "+5", "-3", "1.5", "99999999999", "\\N", "", None, "1e3", "\t7", "forty"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_int("s")).collect()]
    assert got == [12, 5, -3, None, None, None, None, None, None, 7, None]


def test_ipv4_numbers(spark):
    values = ["1.0.0.255", "1.0.0.300", "1.2.3.4.5", "10.12", "a.b.c.d", None, " 1 . 2 . 3 . 4 ",
              "1.2.3.4.", "1.2.3.", "", "255.255.255.255", "1..2.3"]
    df = spark.createDataFrame([(v,) for v in values], "ip string")
    got = [r[0] for r in df.select(ipv4_to_long("ip")).collect()]
    assert got == [16777471, 16777516, 16909060, None, None, None, 16909060,
                   16909060, None, None, 4294967295, None]


def test_full_unicode_case_mapping(spark):
    from loomkit.functions.strings import to_lower, to_upper, upper_or_null

    df = spark.createDataFrame([("straße",), ("İlkay",), ("",), (None,), (" ",)], "s string")
    got = [tuple(r) for r in df.select(to_upper("s"), to_lower("s"), upper_or_null("s")).collect()]
    assert got == [("STRASSE", "straße", "STRASSE"), ("İLKAY", "i̇lkay", "İLKAY"), ("", "", None),
                   (None, None, None), (" ", " ", " ")]
