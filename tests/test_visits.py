"""Retention and next requests against plain loops over made-up requests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from loomkit.operators import visits

LOG = "line_id bigint, ipAddress string, serverTime string, responseCode int, endpoint string"
START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def requests(n: int) -> list[tuple]:
    rng = random.Random(n)
    rows, second = [], 0
    for line in range(n):
        second += rng.choice([0, 0, 1, 20, 300, 1800, 1801, 4000, 40_000])
        zone = dt.timezone(dt.timedelta(hours=rng.choice([0, -8, 5])))
        time = (START + dt.timedelta(seconds=second)).astimezone(zone).strftime("%d/%b/%Y:%H:%M:%S %z")
        rows.append((line, rng.choice(["1.1.1.1", "1.1.1.1", "2.2.2.2", "::1"]), time, rng.choice([200, 204, 404]), rng.choice("/a /b /b?x /c".split())))
    rng.shuffle(rows)
    return rows + [(n, "1.1.1.1", "31/Feb/2026:00:00:00 +0000", 200, "/a")]


def timed(rows):
    for line, ip, time, code, path in rows:
        if not time.startswith("31/Feb"):
            yield ip, dt.datetime.strptime(time, "%d/%b/%Y:%H:%M:%S %z"), line, code, path


def test_next_paths_match_a_plain_loop(spark):
    rows = requests(600)
    following = defaultdict(Counter)
    ordered = sorted(timed(rows))
    for (ip, time, _, code, path), (next_ip, next_time, _, _, next_path) in zip(ordered, ordered[1:]):
        if ip == next_ip and (next_time - time).total_seconds() <= 1800:
            following[f"{code // 100}xx", path][next_path] += 1
    want = {}
    for key, counts in following.items():
        best = min(counts, key=lambda path: (-counts[path], path))
        want[key] = (best, counts[best], counts.total())
    found = visits.endpoint_paths(spark.createDataFrame(rows, LOG)).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == want and len(found) == len(want) > 5


def test_retention_matches_a_plain_loop(spark):
    rows = requests(300)
    days = defaultdict(set)
    for ip, time, *_ in timed(rows):
        days[ip].add(time.astimezone(dt.timezone.utc).date())
    want, everyone = Counter(), Counter(min(seen) for seen in days.values())
    for seen in days.values():
        want.update((min(seen), (day - min(seen)).days) for day in seen)
    found = visits.visitor_retention(spark.createDataFrame(rows + rows, LOG)).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == {key: (n, n / everyone[key[0]]) for key, n in want.items()}
