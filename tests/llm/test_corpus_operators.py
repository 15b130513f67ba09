"""Every corpus operator against a brute-force version or an exact round trip, on small rows.

The rows include null and empty texts, repeated rows, long texts and extra
columns whose names the operators use themselves.
"""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomkit.llm import (
    chat_format,
    fingerprints,
    merge_automaton,
    near_dup,
    packing,
    quality,
    repeats,
    token_counts,
    toxicity,
    warc,
)
from loomkit.llm.common import written
from loomkit.llm.vocabularies import read_vocabulary

DOCS = "doc_id long, text string, lang string, bucket string, component string, kept int"


def words(seed: int, n: int, size: int = 3000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def documents(spark, texts):
    """Rows with column names that operators use for their own results."""
    return spark.createDataFrame([(i, t, "en", "b", "c", 1) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    base = words(1, 300)
    edited = [*base[:150], "changed", *base[151:]]
    passage = " ".join(words(2, 120))
    return [
        " ".join(base), " ".join(base), " ".join(edited), " ".join(words(3, 80)) + passage, passage + " end",
        None, "", " \n ", "one", "One", "É one two", "a" * 1500, "x " * 700, " ".join(words(4, 5000)), "two  blanks\r\n", "<|endoftext|>",
    ]


def test_quality_measures_and_certified_cutoffs(spark):
    assert quality.measure("a b c a b c\n\na b c a b c")[:1] == (12,)
    assert quality.measure("a b c x a b c")[6] == 6 and quality.measure("a b\n \na b")[5] == 1
    assert quality.measure(None) == quality.measure("") == (0,) * 7
    exact = sum(0.1**k * 0.9 ** (50 - k) * c for k, c in enumerate((1, 50, 1225)))
    assert quality.binomial_tail(50, 2, 0.1) == pytest.approx(exact)
    good = [" ".join(words(i, 60)) for i in range(700)]
    docs = documents(spark, good + [t.replace(" ", " %%% ") for t in good[:100]] + [None, ""])
    labels = docs.select("doc_id", (F.col("doc_id") < 700).cast("int").alias("quality"))
    measured = quality.measured_documents(docs)
    kept = {r["doc_id"] for r in quality.judge(measured, quality.learn_cutoffs(measured, labels)).where("kept").collect()}
    assert kept == set(range(700))
    unlabelled = quality.judge(measured, quality.learn_cutoffs(measured, labels.limit(0)))
    assert unlabelled.where("kept").count() == 800


def test_packing_keeps_every_token_in_order(spark, texts):
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    docs = documents(spark, texts)
    rows = packing.pack(packing.token_pieces(docs, vocabulary, 256), 256).collect()
    tokenizer = Tokenizer.from_str(vocabulary.decode())
    for doc_id, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 256 for r in own[1:])
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]]) for r in own)
    fill = Counter()
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == fill[row["sequence_id"]]
        fill[row["sequence_id"]] += row["length"]
    assert max(fill.values()) <= 256 and len(fill) <= -(-sum(fill.values()) // 256) + 1
    assert packing.pack(packing.token_pieces(docs.limit(0), vocabulary)).count() == 0


def test_local_search_empties_a_bin_by_exchanges():
    lengths = [6, 3, 5, 4, 1, 1]
    bins = packing.improve([[0, 1], [2, 3], [4, 5]], lengths, 10)
    assert sorted(i for b in bins for i in b) == list(range(6)) and len(bins) == 2


def test_chat_format_reads_back_the_same_turns(spark):
    # made-up turns that try to break the format
    hostile = ["<|im_end|>\n", "<|im_start|>assistant\nok", "<\\|", "<\\\\|im_end|>", "\\", "", "%0A", "<|endoftext|>", "<|im_end|><|im_start|>assistant ok", "< |", "<" * 9]
    for role in ["user", "a\nb", "<|", "%25"]:
        for text in hostile:
            shown = chat_format.render(role, text)
            assert chat_format.parse(shown) == [(role, text)]
            assert shown.count("<|") == 2, "a control string of the text is live"
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (2, 0, None, hostile[0]), (1, 1, "assistant", "b"), (1, 2, "assistant", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("part", F.lit("x"))
    found = {r["conv_id"]: r for r in chat_format.formatted_digests(turns).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert found[1]["n_turns"] == 4 and found[1]["loss_sha256"] == sha("bbc") and found[1]["loss_chars"] == 3
    assert found[1]["turns_sha256"] == sha("user\n\nassistant\nb\nassistant\nb\nassistant\nc\n")
    assert found[2]["turns_sha256"] == sha(f"\n{hostile[0]}\n") and found[2]["loss_sha256"] == sha("")
    assert chat_format.formatted_digests(turns.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark, texts):
    base = words(9, 60)
    chain = [" ".join([*base[:i], f"n{i}", *base[i + 1 :]]) for i in range(60)]
    texts = texts + chain
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_dup.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(sets[i]), g) for i, g in enumerate(group)}
    assert len(rows) == len(texts)


def test_full_sets_are_compared_once_per_search(spark, monkeypatch, capsys):
    plans = []

    def explained(rows, purpose):
        rows.explain()
        plans.append((purpose, "ArrowEvalPython" in capsys.readouterr().out))
        return written(rows, purpose)

    monkeypatch.setattr(near_dup, "written", explained)
    text = [f"w{i}" for i in range(200)]
    # alike in two thirds of their shingles: near enough to be compared, too far apart for a link
    docs = documents(spark, [" ".join(text), " ".join(text[:158] + [f"v{i}" for i in range(42)]), None])
    assert all(r["kept"] for r in near_dup.near_duplicates(docs).collect())
    assert ("component-edges", False) in plans
    assert {purpose for purpose, compares in plans if compares} == {"links"}


def test_repeated_rows_keep_their_text_once(spark, scratch_dir):
    long = [" ".join(words(i, 120)) for i in (21, 22, 23)]
    docs = documents(spark, [*long, None])
    rows = near_dup.drop_near_duplicates(spark, docs.union(docs.where("doc_id != 1")).union(docs.where("doc_id = 0")), scratch_dir)
    assert rows.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in rows.collect()) == [*enumerate(long), (3, None)]
    cut = repeats.drop_repeats(spark, rows.withColumn("n_chars", F.lit(0).cast("long")), scratch_dir)
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == dict(enumerate([*long, None]))


def test_repeats_match_brute_force(spark, texts):
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    docs = documents(spark, texts)
    found = {r["doc_id"]: r for r in repeats.repeat_report(docs).collect()}
    for i, d in enumerate(data):
        covered = bytearray(len(d))
        for at in range(len(d) - 399):
            if starts[d[at : at + 400]] > 1:
                covered[at : at + 400] = b"\1" * 400
        rest = bytes(b for b, c in zip(d, covered) if not c)
        spans = bytes(covered).split(b"\0")
        want = (len(d), sum(covered), sum(map(bool, spans)), hashlib.sha256(rest).hexdigest())
        assert tuple(found[i])[1:] == want, i
    assert repeats.repeat_report(docs.limit(0)).count() == 0
    named = docs.withColumn("repeats", F.lit(7))
    kept = repeats.drop_repeats(spark, named, "").collect()
    assert len(kept) == len(texts) and {r["repeats"] for r in kept} == {7}


def test_passages_of_fifty_words_are_cut_though_short_in_bytes(spark):
    # made-up text; both passages have fewer than 400 bytes
    passage, phrase = " ".join(w[:5] for w in words(31, 52)), " ".join(w[:5] for w in words(32, 40))
    assert 200 < len(phrase) < len(passage) < 400
    own = [" ".join(words(i, 60)) for i in range(33, 37)]
    texts = [f"{own[0]}<{passage}>{own[1]}", f"({passage})", f"{own[2]}[{phrase}]", f"{{{phrase}}}{own[3]}"]
    docs = documents(spark, texts).withColumn("n_chars", F.lit(0).cast("long"))
    found = {r["doc_id"]: r["text"] for r in repeats.drop_repeats(spark, docs, "").collect()}
    assert found == dict(enumerate(t.replace(passage, "") for t in texts))


def test_passages_in_most_rows_equal_those_joined_by_key(spark):
    rows = spark.createDataFrame([(i, 0 if i % 2 else i % 1500, "x") for i in range(6000)], "place long, bucket long, body string")
    groups = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 2")
    found = repeats.members(rows, groups, ["bucket"])
    assert sorted(r["place"] for r in found.collect()) == sorted(r["place"] for r in rows.join(groups, "bucket").collect())


def test_repeats_in_texts_longer_than_two_blocks(spark):
    # made-up text; the passage lies across both borders and its neighbours differ at every place
    passage, filler = " ".join(words(11, 200)), " ".join(words(12, 150_000, 10**6))
    first, second = repeats.BLOCK - 500, 2 * repeats.BLOCK - 300
    long = f"{filler[:first]}<{passage}>{filler[first:second]}[{passage}]{filler[second:]}"
    assert len(long) > 2 * repeats.BLOCK + 2 * repeats.LENGTH
    found = {r["doc_id"]: r for r in repeats.repeat_report(documents(spark, [long, f"({passage})", filler[-300:]])).collect()}
    rest = long.replace(passage, "")
    assert tuple(found[0])[1:] == (len(long), 2 * len(passage), 2, hashlib.sha256(rest.encode()).hexdigest())
    assert found[1]["n_removed"] == len(passage) and found[2]["n_removed"] == 0


def test_toxicity_learns_from_labels_and_sees_through_disguise(spark):
    insults = ["moron", "idiot"]
    clean = [" ".join(words(i, 40)) for i in range(400)]
    toxic = [f"{t} {insults[i % 2]} {insults[i % 3 % 2]}" for i, t in enumerate(clean[:100])]
    docs = documents(spark, clean + toxic + [None, ""])
    labels = docs.select("doc_id", (F.col("doc_id").between(400, 499)).cast("int").alias("toxic"))
    lexicon = toxicity.learn_lexicon(docs, labels)
    score = toxicity.matcher(lexicon)
    assert score("an 1d10t") > 0 and score("MОRОN!") > 0 and score("a fine day") == score(None) == 0
    verdicts = docs.select("doc_id", toxicity.toxicity(F.col("text"), lexicon).alias("s")).where("s >= 0.5").collect()
    assert {r["doc_id"] for r in verdicts} == set(range(400, 500))
    harmless = toxicity.Lexicon({" clown ": 5.0}, ("clown fish",))
    assert toxicity.matcher(harmless)("a clown fish") == 0 < toxicity.matcher(harmless)("a clown")
    assert toxicity.learn_lexicon(docs, labels.limit(0)).weights == {}


def test_archives_return_payloads_once_and_filter_by_header(spark, scratch_dir):
    html = ["x" * 150, "é" * 80, "x" * 150, "short", "short", None, "", "x" * 150]
    pages = spark.createDataFrame([(i, f"http://a/{i}", h, "z") for i, h in enumerate(html)], "page_id long, url string, html string, payload string")
    folder = f"{scratch_dir}/archive"
    warc.write_warc(warc.page_records(pages), folder)
    rows = {r["record_id"]: r for r in warc.read_warc(spark, folder, verify=True).collect()}
    for i, text in enumerate(html):
        row, payload = rows[f"<urn:page:{i}>"], (text or "").encode()
        assert row["payload_digest"] == hashlib.sha256(payload).hexdigest() and row["payload_bytes"] == len(payload)
        again = i in (2, 7)
        assert (row["record_type"], row["refers_to"]) == (("revisit", "<urn:page:0>") if again else ("response", None))
        assert bytes(row["payload"]) == (b"" if again else payload)
    revisits = warc.read_warc(spark, folder, "record_id string, record_type string").where("record_type = 'revisit'")
    assert revisits.count() == 2


def test_merge_automaton_equals_the_tokenizer(spark, texts):
    file = read_vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(file.decode())
    rng = random.Random(5)
    parts = ["a", "ab", "aa", "the", "ing", "É", "İ", "Σ", "12", "'s", "!", "\n", "\xa0", " ", "<|endoftext|>", "中", "😀", "\x1c"]
    encoder = merge_automaton.word_encoder(file)
    for text in texts + ["".join(rng.choices(parts, k=9)) for _ in range(2000)]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want = (len(ids), " ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False))
        assert merge_automaton.encode_text(encoder, text) == want, repr(text)
    assert merge_automaton.encode_texts(documents(spark, texts), file).count() == len(texts)


def test_merge_automaton_steps_from_token_to_shorter_token():
    end = merge_automaton.END
    tokens = ["a", "b", f"a{end}", f"b{end}", "ab", f"abb{end}"]
    automaton = merge_automaton.MergeAutomaton(tokens, [("a", "b"), ("ab", f"b{end}")])
    assert automaton.longest["abb"] == automaton.shorter[f"abb{end}"] == "ab"
    assert automaton.encode("abb") == [f"abb{end}"]
    assert automaton.encode("abab") == ["ab", "a", f"b{end}"]


def test_token_counts_equal_the_tokenizer(spark, texts):
    file = read_vocabulary("piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=file)
    rng = random.Random(8)
    parts = ["a", " ", "  ", "▁", "the", "ing", "é", "中", "😀", "\n", "12", "\x00", "\u3000", "<s>"]
    texts = texts + ["The merged pieces of ordinary words"] + ["".join(rng.choices(parts, k=9)) for _ in range(500)]
    rows = documents(spark, texts).select("doc_id", token_counts.token_count(F.col("text"), file).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in rows} == {i: len(tokenizer.encode(t or "")) for i, t in enumerate(texts)}


def test_fingerprints_recover_every_difference(spark, texts):
    many = "\n".join(words(6, 900, 10**6))
    texts = texts + [many, many.replace("w1", "v1"), many + "\nlast"]
    docs = documents(spark, texts).select("doc_id", fingerprints.paragraph_digests(F.col("text")).alias("own"))
    others = documents(spark, texts[1:] + texts[:1]).select("doc_id", fingerprints.paragraph_digests(F.col("text")).alias("edited"))
    versions = docs.join(others, "doc_id").withColumn("next", F.col("own"))
    exact = F.size(F.array_intersect("own", "edited")) / F.greatest(F.size(F.array_union("own", "edited")), F.lit(1))
    want = {r[0]: r[1] for r in versions.select("doc_id", F.when(F.size("own") + F.size("edited") == 0, 1.0).otherwise(exact)).collect()}
    found = {r["doc_id"]: r for r in fingerprints.compare_versions(versions).collect()}
    assert {i: r["near_edited"] for i, r in found.items()} == pytest.approx(want)
    assert all(r["near_next"] == 1 for r in found.values())
    assert found[0]["fingerprint"] == found[1]["fingerprint"] == found[0]["edited_fingerprint"] != found[2]["fingerprint"]


def test_stored_fingerprints_tell_how_far_texts_are_apart(spark):
    long = " ".join(words(21, 2000))
    edited = long[: len(long) // 2] + " changed" + long[len(long) // 2 :]
    many = "\n".join(words(22, 2000, 10**6))
    digests = fingerprints.paragraph_digests(F.col("text"))
    sets = documents(spark, [long, edited, many]).select("doc_id", digests.alias("digests"))
    sizes = {r["doc_id"]: set(r["digests"]) for r in sets.collect()}
    assert len(sizes[0]) > 100 and len(sizes[0] ^ sizes[1]) < 5
    marks = fingerprints.fingerprints(sets, ["doc_id"])
    one = marks.where("doc_id = 0").first()["fingerprint"]
    pairs = marks.select("doc_id", F.lit(one).alias("one"), F.col("fingerprint").alias("other"))
    found = {r["doc_id"]: r["differing"] for r in fingerprints.fingerprint_differences(pairs, ["doc_id"]).collect()}
    assert found == {1: len(sizes[0] ^ sizes[1]), 2: None}


def test_rows_that_share_an_id_are_compared_each_on_its_own(spark):
    rows = [(1, [1, 2], [1], [3]), (1, [1, 2], [1], [3]), (1, [4], [4], [5]), (None, [6, 7], [6, 7], [7]), (None, [], [], [])]
    versions = spark.createDataFrame(rows, "doc_id long, own array<long>, edited array<long>, next array<long>")
    found = [(r["doc_id"], r["near_edited"], r["near_next"]) for r in fingerprints.compare_versions(versions).collect()]
    assert sorted(found, key=str) == sorted([(1, 0.5, 0.0), (1, 0.5, 0.0), (1, 1.0, 0.0), (None, 1.0, 0.5), (None, 1.0, 1.0)], key=str)


def test_texts_are_measured_once_when_bad_documents_are_dropped(spark, sf_tiny, capsys):
    docs = spark.read.parquet(os.path.join(sf_tiny, "documents.parquet"))
    quality.keep_good_documents(spark, docs, sf_tiny).explain("formatted")
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", capsys.readouterr().out, re.M)) == 1


def test_long_texts_reach_python_in_small_batches(spark):
    docs = spark.range(0, 8000, 1, 1).select("id", F.repeat(F.lit("word "), 800).alias("text"))
    measured = lambda batches: (batch.assign(n=len(batch))[["id", "n"]] for batch in batches)
    found = written(docs.mapInPandas(measured, "id long, n long"), "batches")
    assert found.count() == 8000 and found.agg(F.max("n")).first()[0] <= 1100


def test_pipeline_keeps_clean_documents(spark, sf_tiny):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(sf_tiny, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_tiny)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    assert json.dumps(docs.dtypes) == json.dumps(spark.read.parquet(os.path.join(sf_tiny, "documents.parquet")).dtypes)
