"""Range matches: known cases and agreement with a naive join."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from loomkit.functions.ipv4 import ipv4_to_long
from loomkit.operators import geo

RANGES = [(16777216, 16777471, "A", "pa"), (16777471, 16777727, "B", None), (16777900, 16777800, "X", "inverted")]
RANGE_SCHEMA = "long_ip_start bigint, long_ip_end bigint, country string, province string"
LOGIN_SCHEMA = "logtime string, account_id string, ip string, pt string"


def _logins(spark, ips):
    rows = [("2026-03-02 00:00:00", str(i), ip, "2026-03-02") for i, ip in enumerate(ips)]
    return spark.createDataFrame(rows, LOGIN_SCHEMA)


def test_known_matches(spark):
    ranges = spark.createDataFrame(RANGES, RANGE_SCHEMA)
    logins = _logins(spark, ["1.0.0.0", "1.0.0.255", "1.0.0.300", "255.255.255.255", "1.0", "a.b.c.d", None,
                             "1.0.2.100"])
    enriched = sorted((r["account_id"], r["country"]) for r in geo.enrich_login_regions(logins, ranges).collect())
    assert enriched == [("0", "A"), ("1", "A"), ("1", "B"), ("2", "B")]
    lookup = {r["account_id"]: r["country"] for r in geo.lookup_ip_country(logins, "ip", ranges).collect()}
    assert lookup == {"0": "A", "1": "B", "2": "B", "3": None, "4": None, "5": None, "6": None, "7": None}
    unmatched = {r["account_id"]: r["reason"] for r in geo.unmatched_logins(logins, ranges).collect()}
    assert unmatched == {"3": "no_range", "4": "bad_ip", "5": "bad_ip", "6": "bad_ip", "7": "no_range"}


def test_bucketed_join_agrees_with_naive_join(spark):
    rnd = random.Random(7)
    ranges = []
    for i in range(300):
        start = rnd.randrange(0, 2**32)
        width = rnd.choice([1, 50, 5000, 2**20, 2**26])
        ranges.append((start, start + width, f"c{i % 13}", f"p{i}"))
    ranges += ranges[:5]  # repeated ranges multiply matches
    ranges.append((2**31, 2**31 - 10, "inv", "inv"))
    ips = [".".join(str(rnd.randrange(0, 256)) for _ in range(4)) for _ in range(2000)] + ["1.2.3.400", "x"]
    r_df = spark.createDataFrame(ranges, RANGE_SCHEMA)
    l_df = _logins(spark, ips)
    got = sorted(tuple(r) for r in geo.enrich_login_regions(l_df, r_df).collect())
    numbered = l_df.withColumn("n", ipv4_to_long("ip"))
    naive = numbered.join(
        r_df, (F.col("n") >= F.col("long_ip_start")) & (F.col("n") <= F.col("long_ip_end"))
    ).select("logtime", "account_id", "country", "province", "pt")
    assert got == sorted(tuple(r) for r in naive.collect())
    assert len(got) > 100


def test_huge_ranges_leave_the_buckets_of_narrow_ones_small(spark):
    wide = [(0, 2**63 - 1, "open", None), (0, 2**60, "huge", None)]
    ranges = spark.createDataFrame(wide + [(i * 1000, i * 1000 + 10, "narrow", None) for i in range(1000)], RANGE_SCHEMA)
    levelled = geo.levelled_ranges(ranges)
    narrow = geo.range_buckets(levelled, 4).select(F.size("_ranges").alias("n")).agg(F.count("n"), F.max("n")).first()
    assert narrow[0] <= 2000 and narrow[1] == 1
    assert geo.range_buckets(levelled, geo.TOP_LEVEL).count() <= 17
    found = geo.enrich_login_regions(_logins(spark, ["0.0.3.232", "0.0.3.250"]), ranges)
    assert sorted((r["account_id"], r["country"]) for r in found.collect()) == [
        ("0", "huge"), ("0", "narrow"), ("0", "open"), ("1", "huge"), ("1", "open")]


def test_lookups_read_their_input_once(spark, scratch_dir):
    path = f"{scratch_dir}/logins-once"
    _logins(spark, ["1.0.0.1"]).write.parquet(path)
    ranges = spark.createDataFrame(RANGES, RANGE_SCHEMA)
    plan = geo.lookup_ip_country(spark.read.parquet(path), "ip", ranges)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1


def test_no_valid_range_matches_nothing(spark):
    ranges = spark.createDataFrame(RANGES[2:], RANGE_SCHEMA)
    logins = _logins(spark, ["1.0.0.1", None])
    assert geo.enrich_login_regions(logins, ranges).count() == 0
    assert {r["reason"] for r in geo.unmatched_logins(logins, ranges).collect()} == {"no_range", "bad_ip"}


def test_counts_by_region(spark):
    ranges = spark.createDataFrame(RANGES, RANGE_SCHEMA)
    logins = _logins(spark, ["1.0.0.1", "1.0.0.2", "1.0.0.255"]).union(_logins(spark, ["1.0.0.1"]))
    counts = {(r["country"], r["province"]): (r["logins"], r["accounts"])
              for r in geo.login_counts_by_region(geo.enrich_login_regions(logins, ranges)).collect()}
    assert counts == {("A", "pa"): (4, 3), ("B", None): (1, 1)}


def test_login_region_job_appends_by_partition(spark):
    from loomkit.context import fresh_table_name
    from loomkit.plans.regions import login_regions_job

    logins_t, ranges_t, target = fresh_table_name("logins"), fresh_table_name("ranges"), fresh_table_name("regions")
    rows = [("2026-03-02 23:59:59", "1", "1.0.0.1", "2026-03-03"), ("2026-03-02 10:00:00", "2", "1.0.0.255", "2026-03-02"),
            (None, "3", "bad", "2026-03-02")]
    spark.createDataFrame(rows, LOGIN_SCHEMA).write.saveAsTable(logins_t)
    spark.createDataFrame(RANGES, RANGE_SCHEMA).write.saveAsTable(ranges_t)
    spark.sql(f"CREATE TABLE {target} (logtime string, account_id string, country string, province string, pt string) "
              "USING parquet PARTITIONED BY (pt)")
    out = login_regions_job(spark, logins_t, ranges_t, target)
    got = sorted(tuple(r) for r in out.select("logtime", "account_id", "country", "province", "pt").collect())
    assert got == [("2026-03-02 10:00:00", "2", "A", "pa", "2026-03-02"), ("2026-03-02 10:00:00", "2", "B", None, "2026-03-02"),
                   ("2026-03-02 23:59:59", "1", "A", "pa", "2026-03-03")]
    parts = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {target}").collect())
    assert parts == ["pt=2026-03-02", "pt=2026-03-03"]
