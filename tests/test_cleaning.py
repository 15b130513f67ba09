"""Video record cleaning and user cells."""

from __future__ import annotations

import os

from loomkit.operators import cleaning, words
from loomkit.sinks.files import text_files

T = "\t"
VIDEO_CASES = [
    (f"a{T}b{T}c{T}X & Y{T}e{T}f{T}g{T}h", None),
    (f"a{T}b{T}c{T}X & Y{T}e{T}f{T}g{T}h{T}", None),
    (f"a{T}b{T}c{T}X & Y{T}e{T}f{T}g{T}h{T}i", f"a{T}b{T}c{T}X&Y{T}e{T}f{T}g{T}h{T}i{T}"),
    (f"a{T}b{T}c{T}X & Y{T}e{T}f{T}g{T}h{T}i{T}r1", f"a{T}b{T}c{T}X&Y{T}e{T}f{T}g{T}h{T}i{T}r1"),
    (f"a{T}b b{T}c{T}X{T}e{T}f{T}g{T}h{T}i{T}r1{T}{T}r3", f"a{T}b b{T}c{T}X{T}e{T}f{T}g{T}h{T}i{T}r1&&r3"),
    ("", None),
]


def test_video_records(spark):
    lines = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(VIDEO_CASES)], "line_id bigint, value string")
    complete = {r["line_id"] for r in cleaning.filter_complete_records(lines).collect()}
    assert complete == {i for i, (_, out) in enumerate(VIDEO_CASES) if out is not None}
    got = {r["line_id"]: r["value"] for r in cleaning.normalize_video_records(lines).collect()}
    assert got == {i: out for i, (_, out) in enumerate(VIDEO_CASES) if out is not None}


def test_clean_job_writes_seven_sorted_files(spark, scratch_dir):
    rows = [(i, f"v{i % 40}{T}u{T}1{T}Music & Dance{T}2{T}3{T}4{T}5{T}6{T}r{i}") for i in range(300)]
    lines = spark.createDataFrame(rows, "line_id bigint, value string")
    target = os.path.join(scratch_dir, "clean")
    cleaning.clean_video_job(lines, target)
    files = sorted(f for f in os.listdir(target) if f.startswith("part-"))
    assert len(files) == 7
    back = []
    for f in files:
        with open(os.path.join(target, f), encoding="utf-8") as fh:
            got = fh.read().splitlines()
        assert got == sorted(got, key=lambda s: s.encode())
        back += got
    assert sorted(back) == sorted(r["value"] for r in cleaning.normalize_video_records(lines).collect())


def test_user_cells_newest_line_wins(spark):
    lines = spark.createDataFrame(
        [(1, "7::M::30::4::100"), (2, "7::F::31::::200::extra"), (3, "8::M::20"), (4, ""), (5, "9::::1::2::3::")],
        "line_id bigint, value string",
    )
    cells = {(r["row_key"], r["family"], r["qualifier"]): r["value"] for r in cleaning.user_cells(lines).collect()}
    assert cells == {
        ("7", "f1", "gender"): "F", ("7", "f1", "age"): "31", ("7", "f2", "position"): "", ("7", "f2", "code"): "200",
        ("9", "f1", "gender"): "", ("9", "f1", "age"): "1", ("9", "f2", "position"): "2", ("9", "f2", "code"): "3",
    }


def test_clean_job_refuses_existing_folder(spark, scratch_dir):
    import pytest

    lines = spark.createDataFrame([(1, f"a{T}b{T}c{T}X{T}e{T}f{T}g{T}h{T}i")], "line_id bigint, value string")
    os.makedirs(os.path.join(scratch_dir, "exists"))
    with pytest.raises(Exception):
        cleaning.clean_video_job(lines, os.path.join(scratch_dir, "exists"))


def test_a_repeated_line_fills_every_file(spark, scratch_dir):
    line = T.join("abcXefghi")
    lines = spark.createDataFrame([(i, line) for i in range(100)], "line_id bigint, value string")
    target = os.path.join(scratch_dir, "repeats")
    cleaning.clean_video_job(lines, target)
    assert len([f for f in os.listdir(target) if f.startswith("part-")]) == 7


def test_clean_video_job_always_writes_seven_files(spark, scratch_dir):
    for n in (0, 1, 7, 10, 50):
        lines = spark.createDataFrame([("\t".join([f"v{i:02}", *"abcdefgh"]),) for i in range(n)], "value string")
        path = f"{scratch_dir}/clean{n}"
        cleaning.clean_video_job(lines.repartition(4), path)
        files = text_files(spark, path)
        found = [[r[0] for r in spark.read.text(f).collect()] for f in files]
        assert len(files) == 7 and all(rows == sorted(rows) for rows in found)
        assert sum(map(len, found)) == n


def test_routed_words_fill_three_files(spark, scratch_dir):
    for i, names in enumerate([["stone", "bread"], ["a", "planet", "river"], []]):
        counts = spark.createDataFrame([(name, 3) for name in names], "token string, count bigint")
        path = f"{scratch_dir}/routed{i}"
        words.write_routed(words.routed_counts(counts), path)
        assert len(text_files(spark, path)) == 3
        assert sorted(r["word"] for r in words.read_routed(spark, path).collect()) == sorted(names)
