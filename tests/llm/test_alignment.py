"""Aligned tokens against a comparison of all token pairs of a text."""

from __future__ import annotations

import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from loomkit.llm import alignment
from loomkit.llm.vocabularies import byte_symbols, read_vocabulary


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = [0]
    for token in tokens:
        ends.append(ends[-1] + len(token))
    return list(zip(ends, ends[1:]))


def test_alignment_matches_a_comparison_of_all_tokens(spark, monkeypatch):
    files = read_vocabulary("byte_bpe_50k.json"), read_vocabulary("piece_bpe_32k.model")
    byte_level = Tokenizer.from_str(files[0].decode())
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    byte_of = {symbol: byte for byte, symbol in byte_symbols().items()}
    rng = random.Random(3)
    parts = ["the ", "straw", "berry ", "ing", " ", "  ", "é", "中", "😀", "\n", "12", "<|endoftext|>", "<s>", "Σ", "\x00"]
    texts = [None, "", " ", "Strawberries and cream", "changed ▁ sign", "the the the"] + ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(200)]
    texts += texts[3:5] + ["word " * 300 + " " * 300]

    want, counts = [], Counter()
    for text in texts:
        a = byte_level.encode(" " + text, add_special_tokens=False) if text else None
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(map(byte_of.__getitem__, t)) for t in a.tokens] if a else []
        b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
        ids = a.ids if a else []
        if not text or b"".join(a_bytes) != f" {text}".encode() or b"".join(b_bytes) != f" {text}".encode():
            want.append(([], [], [], ""))
            continue
        at_a, at_b = spans(a_bytes), spans(b_bytes)
        links = [(i, j) for i, (s, e) in zip(ids, at_a) for j, (t, f) in zip(b, at_b) if s < f and t < e]
        ends = sorted({e for _, e in at_a} & {e for _, e in at_b})
        groups = [
            ",".join(str(i) for i, (_, e) in zip(ids, at_a) if low < e <= high) + "|" + ",".join(str(j) for j, (_, e) in zip(b, at_b) if low < e <= high)
            for low, high in zip([0, *ends], ends)
        ]
        counts.update(links)
        want.append((ids, b, links, ";".join(groups)))
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)

    monkeypatch.setattr(alignment, "CHUNK", 500)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, pair string, block int")
    found = {r["doc_id"]: r for r in alignment.align_documents(docs, *files).collect()}
    assert len(found) == len(texts)
    for i, (a, b, links, groups) in enumerate(want):
        best = sum(counts[link] == most[link[1]] for link in links)
        row = (len(a), len(b), groups.count("|"), len(links), groups, best, sum(counts[link] for link in links))
        assert tuple(found[i])[1:] == row, repr(texts[i])[:80]
    assert alignment.align_documents(docs.limit(0), *files).count() == 0
