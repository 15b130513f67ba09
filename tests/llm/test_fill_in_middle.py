"""Rearranged texts against a plain reading of the rule, and back to the original."""

from __future__ import annotations

import hashlib
import random
import re

from loomkit.llm import fill_in_middle as fim

WORD = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id: int, text: str) -> tuple:
    units = WORD.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    first, second, whether, which = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or whether % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if which % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_follow_the_rule_and_come_back(spark):
    rng = random.Random(4)
    parts = ["word", " ", "  ", "\n", "é", "中", "😀", "\xa0", "<", "P>", "<P", "\t", "\x1c", "."]
    texts = [None, "", " ", "one", "a<P>b", "<M", "word " * 50_000] + ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(7, texts[7], "x", 1), (None, "a b c", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")
    made = fim.fill_in_middle(docs)
    found = made.withColumn("restored", fim.restored_text("output", "form")).collect()
    assert len(found) == len(rows)
    forms = set()
    for row in found:
        if row["doc_id"] is None:
            assert row["restored"] == "a b c"
            continue
        text = texts[row["doc_id"]] or ""
        assert tuple(row)[1:6] == expected(row["doc_id"], text)
        assert row["restored"] == text
        forms.add(row["form"])
    assert forms == {"plain", "spm", "psm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_rotation_exchanges_neighbours_in_place():
    buffer = bytearray(b"..abcXY..")
    fim.rotate(buffer, 2, 5, 7)
    assert buffer == b"..XYabc.."
    fim.rotate(buffer, 2, 4, 7)
    assert buffer == b"..abcXY.."
