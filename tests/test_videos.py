"""Video links on small made-up records, and ranks against a direct solution."""

from __future__ import annotations

import random

import numpy as np
import pytest

from loomkit.operators import videos


def record(video: str, related: list[str], category: str = "Film & TV") -> str:
    return "\t".join([video, "user", "10", category, "60", "5", "4.0", "2", "1", *related])


def newest(spark, values: list[str]):
    return videos.newest_videos(spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string"))


def test_newest_record_counts_and_links_are_distinct(spark):
    rows = [record("a", ["b"]), record("a", ["c", "c", "", "a", "b "]), "x\ty", "", record("", ["a"]), record("b", [])]
    found = {r["video_id"]: (r["category"], r["related"]) for r in newest(spark, rows).collect()}
    assert found == {"a": ("Film&TV", ["c", "b "]), "b": ("Film&TV", [])}
    links = videos.video_category_links(newest(spark, [record("a", ["b", "z"], "A"), record("b", ["a"], "B")])).collect()
    assert sorted((tuple(r) for r in links), key=str) == [("A", "B", 1, 0.5), ("A", None, 1, 0.5), ("B", "A", 1, 1.0)]


@pytest.mark.parametrize("linking", [0, 20, 38])
def test_ranks_solve_their_equations(spark, linking):
    rng, n = random.Random(linking), 40
    # a few videos draw most links, some have none, and some links lead nowhere
    related = [[f"v{min(rng.randrange(n), rng.randrange(n))}" for _ in range(rng.randrange(1, 9))] + ["gone"] if i < linking else [] for i in range(n)]
    rows = [record(f"v{i}", names) for i, names in enumerate(related)]
    matrix, links_in = np.zeros((n, n)), [0] * n
    for i, names in enumerate(related):
        targets = {int(name[1:]) for name in names if name not in ("gone", f"v{i}")}
        for j in targets:
            matrix[j, i] = 1 / len(targets)
            links_in[j] += 1
        if not targets:
            matrix[:, i] = 1 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n))
    found = {r["video_id"]: r for r in videos.video_link_rank(newest(spark, rows)).collect()}
    assert [found[f"v{i}"]["link_rank"] for i in range(n)] == pytest.approx(want, rel=1e-3)
    assert [found[f"v{i}"]["links_in"] for i in range(n)] == links_in
    assert sum(r["link_rank"] for r in found.values()) == pytest.approx(1)


def test_no_records_have_no_ranks(spark):
    assert videos.video_link_rank(newest(spark, ["short\tline"])).collect() == []


def test_rounds_pass_on_numbers_only(spark, monkeypatch):
    kept, store = {}, videos.stored
    monkeypatch.setattr(videos, "stored", lambda df, purpose: kept.setdefault(purpose, df.dtypes) and store(df, purpose))
    ranks = videos.video_link_rank(newest(spark, [record("a", ["b"]), record("b", ["a", "c"]), record("c", [])]))
    assert sorted((r["video_id"], r["links_in"]) for r in ranks.collect()) == [("a", 1), ("b", 1), ("c", 1)]
    assert kept["video-links"] == [("source", "bigint"), ("targets", "array<bigint>")]
    assert kept["passed-ranks"] == [("video", "bigint"), ("passed", "double")]
