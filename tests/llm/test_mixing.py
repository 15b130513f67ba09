"""Mixes against their targets, and the flow against a search over all small flows."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from loomkit.llm import mixing


def test_words_are_counted_between_blanks(spark):
    texts = [None, "", " \t", "one", " two  words\r\n", "a\xa0b", "\x1c a", "é 中 😀"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.word_count(F.col("text"))).collect()
    assert [r[0] for r in rows] == [0, 0, 0, 1, 2, 1, 2, 3]


def test_targets_pass_on_what_small_sources_cannot_take():
    assert mixing.source_targets({"a": 100, "b": 100, "c": 600}, {"a": 5, "b": 2, "c": 1}) == {"a": 300, "b": 300, "c": 200}
    assert mixing.source_targets({"a": 10, "b": 0}, {"a": 1, "b": 1}) == {"a": 10, "b": 0}
    assert mixing.source_targets({}, {}) == {}


def repetition(flow, sizes) -> int:
    """Words beyond the first copy, those beyond the second counted twice."""
    given = {p: sum(f.values()) for p, f in flow.items()}
    return sum(max(0, given[p] - copies * sizes[p]) for p in sizes for copies in (1, 2))


def test_flow_repeats_as_little_as_any_other():
    rng = random.Random(1)
    for _ in range(60):
        patterns = rng.sample([("a",), ("b",), ("a", "b"), ("b", "c"), ("a", "b", "c")], 3)
        sizes = {p: rng.randrange(1, 4) for p in patterns}
        quotas = {s: rng.randrange(0, 6) for s in "abc"}
        flow = mixing.route(sizes, quotas)
        arcs = [(p, s) for p in patterns for s in p]
        best = None
        for amounts in itertools.product(range(6), repeat=len(arcs)) if len(arcs) < 6 else ():
            into = {s: sum(n for (_, t), n in zip(arcs, amounts) if t == s) for s in "abc"}
            out = {p: {s: n for (q, s), n in zip(arcs, amounts) if q == p} for p in patterns}
            if all(into[s] <= quotas[s] for s in "abc") and all(sum(out[p].values()) <= 3 * sizes[p] for p in patterns):
                best = min(best or (0, 0), (-sum(amounts), repetition(out, sizes)))
        into = {s: sum(f.get(s, 0) for f in flow.values()) for s in "abc"}
        assert all(into[s] <= quotas[s] for s in "abc") and all(sum(flow[p].values()) <= 3 * sizes[p] for p in patterns)
        if best:
            assert (-sum(into.values()), repetition(flow, sizes)) == best


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        source = [["web"], ["web"], ["web", "code"], ["books"], [None], None][rng.randrange(6) if i % 2 else 0]
        rows.append((i, "w " * rng.randrange(200), source, "x"))
    docs = spark.createDataFrame(rows + [(5000, None, ["web"], "x")], "doc_id long, text string, sources array<string>, size string")
    mixed, plan = mixing.mix_sources(docs, {"web": 1, "code": 3, "books": 1, None: 1})
    plan = {r["source"]: (r["source_size"], r["target"]) for r in plan.collect()}
    found = {r["doc_id"]: r for r in mixed.collect()}
    assert len(found) == len(rows) + 1
    assert all(r["size"] == len((text or "").split()) for (i, text, *_), r in zip(rows, map(found.get, range(3000))))
    assert all(r["taken"] in {copies * r["size"] for copies in range(4)} for r in found.values())
    assert all(r["taken"] == 0 for r in found.values() if r["sources"] is None)
    for source in ("books", None):
        taken = sum(r["taken"] for r in found.values() if r["sources"] == [source])
        assert taken == pytest.approx(plan[source][1], abs=5)
    total = sum(r["taken"] for r in found.values())
    assert total == pytest.approx(sum(target for _, target in plan.values()), abs=20)
    again = {r["doc_id"]: r["taken"] for r in mixing.mix_sources(docs.repartition(7), {"web": 1, "code": 3, "books": 1, None: 1})[0].collect()}
    assert again == {i: r["taken"] for i, r in found.items()}
    assert mixing.mix_sources(docs.limit(0))[0].count() == 0
