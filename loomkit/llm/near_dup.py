"""Near-duplicate documents by b-bit MinHash, with every link confirmed on full shingle sets.

1. Each text becomes a set of hashed five-word shingles, 128 minima over it,
   band keys of four minima each, and a packed signature of the minima's low
   bits. Documents with equal sets form a class that one of them stands for.
2. Documents that share a band key are candidates. In every round, each key
   draws a centre from its largest group, and the documents outside this group
   are compared with it. That takes a number of pairs in proportion to the rows,
   however large a group is. The signatures' equal bits, corrected for chance
   agreement, estimate the similarity; each document's best centre is confirmed
   on the full sets. Rounds with new centres go on while they find links, which
   joins even groups whose members are barely similar.
3. Where a band key still holds documents of several groups, a few are compared
   with each other. Of many, those outside the key's largest group are looked up
   by their rarest shingles, of which linked documents share one. So no link is
   missed, and few pairs are made.

Bands find a pair of similarity 0.75 with a chance of 0.99997, and more similar
ones more surely. Defined results: texts with fewer words than a shingle have
one shingle of all words; null texts and texts without words have none and are
linked with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.context import read_table
from loomkit.llm.common import written

SHINGLE_WORDS = 5
#: A link needs 100 * intersection >= LEAST_PERCENT * union.
LEAST_PERCENT = 75
MINIMA, BAND_ROWS, BANDS, BITS = 128, 4, 28, 4
#: Rounds end when fewer than one in so many comparisons finds a link; what they leave is searched exactly.
WORTHWHILE = 50
#: Documents sharing a band key that are compared directly, at most; more are looked up by their rarest shingles.
SMALL_BAND = 16
#: How far below the limit an estimate may lie before a pair is left unconfirmed: five standard errors.
MARGIN = 0.2
#: The same for the rounds, which may leave a pair to the search after them.
LIKELY_MARGIN = 0.04
SIGNATURES = "doc_id long, n_shingles long, set_digest binary, bands array<long>, signature array<long>"

_random = np.random.default_rng(20)
PLACES = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = _random.integers(1, 2**63, (MINIMA, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 2**63, (MINIMA, 1), dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers whose every bit depends on all bits of the input."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """The sorted set of a text's hashed shingles; only A to Z are lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    length = min(len(words), SHINGLE_WORDS)
    windows = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        windows += hashes[i : len(words) - length + 1 + i] * PLACES[i]
    return np.unique(mixed(windows))


def minima(values: np.ndarray) -> np.ndarray:
    """The least of 128 hash functions over a set."""
    least = np.full(MINIMA, 2**32 - 1, np.uint64)
    for start in range(0, len(values), 2048):
        hashed = (values[start : start + 2048] * FACTORS + OFFSETS) >> np.uint64(32)
        least = np.minimum(least, hashed.min(axis=1))
    return least


def signature_row(doc_id: int, text: str | None) -> tuple:
    found = shingles(text)
    if not len(found):
        return doc_id, 0, None, [], []
    least = minima(found)
    bands = np.arange(BANDS, dtype=np.uint64)
    for row in range(BAND_ROWS):
        bands = mixed(bands * np.uint64(2**32 + 1) + least[row * BANDS : (row + 1) * BANDS])
    planes = (least[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).reshape(-1, 64, BITS)
    packed = np.bitwise_or.reduce(planes << np.arange(64, dtype=np.uint64)[:, None], axis=1).ravel()
    digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
    return doc_id, len(found), digest, bands.view(np.int64), packed.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """What :data:`SIGNATURES` lists, for every document."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["doc_id", "n_shingles", "set_digest", "bands", "signature"]
        for batch in batches:
            yield pd.DataFrame(map(signature_row, batch["doc_id"], batch["text"]), columns=columns)

    return docs.select("doc_id", "text").mapInPandas(sign, SIGNATURES)


def estimated_similarity(a: str, b: str) -> Column:
    """The similarity behind two packed signatures, less the agreement that chance gives.

    A signature holds, for every 64 minima, one number per low bit, so a minimum
    differs where any of these numbers do.
    """
    differing = F.lit(0)
    for start in range(0, MINIMA * BITS // 64, BITS):
        planes = [F.get(a, i).bitwiseXOR(F.get(b, i)) for i in range(start, start + BITS)]
        differing += F.bit_count(reduce(Column.bitwiseOR, planes))
    chance = 2.0**-BITS
    return (1 - differing / MINIMA - chance) / (1 - chance)


def worth_confirming(a: str, b: str) -> Column:
    """Whether two rows' set sizes allow a link and their signatures make one possible."""
    small, large = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    return (100 * small >= LEAST_PERCENT * large) & (
        estimated_similarity(f"{a}.signature", f"{b}.signature") >= LEAST_PERCENT / 100 - MARGIN
    )


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two full shingle sets are similar enough for a link."""
    common = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * common >= LEAST_PERCENT * (len(one) + len(other) - common)


def linked(a: str, b: str) -> Column:
    @F.pandas_udf("boolean")
    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(map(similar, x, y), dtype="bool")

    return compare(a, b)


def shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and the full set ``shingles`` of the documents in ``ids``."""

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [shingles(t).view(np.int64) for t in batch["text"]]})

    chosen = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    return written(chosen.mapInPandas(full_sets, "doc_id long, shingles array<long>"), "shingle-sets")


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose texts are linked."""
    ids = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
    sets = shingle_sets(docs, ids)
    one, other = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    return pairs.join(one, "a").join(other, "b").where(linked("set_a", "set_b")).select("a", "b")


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (least id reachable) of every node of ``edges`` (``a``, ``b``).

    Alternates two steps that hang neighbours onto the least node known, until
    only stars remain. Every round is written, so none is repeated.
    """
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a")).where("a != b")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a != b")
        edges = written(down.distinct(), "component-edges")
        ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
        if ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty():
            break
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return written(edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots), "components")


def likely_links(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """For each ``a`` of ``pairs`` the ``b`` that looks most similar, if the two are probably linked."""
    marks = signed.select("doc_id", F.struct("n_shingles", "signature").alias("mark"))
    seen = pairs.join(marks.toDF("a", "one"), "a").join(marks.toDF("b", "other"), "b").where(worth_confirming("one", "other"))
    seen = seen.select("a", F.struct(estimated_similarity("one.signature", "other.signature").alias("similarity"), -F.col("b"), "b").alias("best"))
    likely = seen.where(F.col("best.similarity") >= LEAST_PERCENT / 100 - LIKELY_MARGIN)
    return likely.groupBy("a").agg(F.max("best").alias("best")).select("a", "best.b")


def band_pairs(mixed: DataFrame, signed: DataFrame) -> DataFrame:
    """Pairs of different groups in bands of few documents that may still be linked."""
    marks = signed.select("doc_id", "n_shingles", "signature")
    rows = mixed.select("band", "doc_id", "component").join(marks, "doc_id").select("band", F.struct("component", *marks.columns).alias("doc"))
    both = rows.toDF("band", "a").join(rows.toDF("band", "b"), "band")
    both = both.where((F.col("a.doc_id") < F.col("b.doc_id")) & (F.col("a.component") != F.col("b.component")) & worth_confirming("a", "b"))
    return both.select("a.doc_id", F.col("b.doc_id").alias("b")).toDF("a", "b")


def remaining_pairs(grouped: DataFrame, outside: DataFrame, signed: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs of an ``outside`` document and one of another group that may still be linked.

    All shingles are put in one order, the rarest first. If a link leaves out at
    most so many shingles of either document, the first so many and one more of
    both lists have one in common. Most documents that no round could link start
    with shingles of their own, which rules out all partners at once.
    """
    members = grouped.select("doc_id", "component").distinct().join(outside.withColumn("outside", F.lit(True)), "doc_id", "left")
    members = written(members.join(signed.select("doc_id", "n_shingles", "signature"), "doc_id"), "remaining-documents")
    sets = shingle_sets(docs, members)
    postings = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = postings.groupBy("shingle").count().where("count > 1")
    one_document = Window.partitionBy("doc_id")
    among_shared = F.row_number().over(one_document.orderBy("count", "shingle"))
    place = F.col("n") - F.count("*").over(one_document) + among_shared
    # what two sets of a link share at least: three quarters of the larger one, six sevenths of two equally large ones
    first = postings.join(counts, "shingle").withColumn("place", place).where(100 * (F.col("place") - 1) <= (100 - LEAST_PERCENT) * F.col("n"))
    first = first.join(members, "doc_id").select("shingle", F.struct("place", *members.columns).alias("doc"))
    first = written(first, "rarest-shingles")
    common = F.ceil((F.col("a.n_shingles") + F.col("b.n_shingles")) * LEAST_PERCENT / (100 + LEAST_PERCENT))
    both = first.toDF("shingle", "a").join(first.toDF("shingle", "b"), "shingle").where(
        (F.col("a.doc_id") < F.col("b.doc_id"))
        & (F.col("a.component") != F.col("b.component"))
        & F.coalesce("a.outside", "b.outside", F.lit(False))
        & (F.col("a.place") <= F.col("a.n_shingles") - common + 1)
        & (F.col("b.place") <= F.col("b.n_shingles") - common + 1)
        & worth_confirming("a", "b")
    )
    return both.select("a.doc_id", F.col("b.doc_id").alias("b")).distinct().toDF("a", "b")


def similar_groups(signed: DataFrame, docs: DataFrame) -> DataFrame:
    """:func:`components` of the links among ``signed`` documents with distinct sets."""
    keyed = signed.select(F.explode("bands").alias("band"), "doc_id")
    shared = written(keyed.groupBy("band").count().where("count > 1").select("band"), "shared-bands")
    rows = written(keyed.join(shared, "band"), "banded-documents")
    groups = signed.limit(0).select(F.col("doc_id").alias("id"), F.col("doc_id").alias("component"))
    turn, found, tried = 0, 1, 1
    while True:
        known = groups.withColumnRenamed("id", "doc_id")
        grouped = rows.join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        grouped = written(grouped, "grouped-documents")
        drawn = F.min_by("doc_id", F.xxhash64(F.lit(turn), "band", "doc_id"))
        parts = grouped.groupBy("band", "component").agg(F.count("*").alias("n"), drawn.alias("centre"))
        largest = F.max_by(F.struct("component", "centre"), F.struct("n", F.xxhash64("band", "component")))
        main = parts.groupBy("band").agg(largest.alias("main"), F.count("*").alias("parts"), F.sum("n").alias("size")).where("parts > 1")
        mixed = grouped.join(written(main, "mixed-bands"), "band")
        outside = mixed.where("component != main.component")
        if found * WORTHWHILE <= tried:
            break
        pairs = outside.select(F.col("doc_id").alias("a"), F.col("main.centre").alias("b")).distinct()
        best = written(likely_links(pairs, signed), "first-pairs")
        links = written(confirmed(best, docs), "links")
        turn, found, tried = turn + 1, links.count(), best.count()
        if found:
            groups = components(stars(groups).union(links))

    few, many = F.col("size") <= SMALL_BAND, F.col("size") > SMALL_BAND
    rest = remaining_pairs(mixed.where(many), outside.where(many).select("doc_id").distinct(), signed, docs)
    rest = written(band_pairs(mixed.where(few), signed).union(rest).distinct(), "remaining-pairs")
    if rest.isEmpty():
        return groups
    # read several times by components, which would compare the full sets each time
    return components(stars(groups).union(written(confirmed(rest, docs), "links")))


def stars(groups: DataFrame) -> DataFrame:
    """One link from every document to its component."""
    return groups.where("id != component").select(F.col("id").alias("a"), F.col("component").alias("b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document its number of shingles, the least ``doc_id`` of its group, and whether it is that one."""
    signed = written(signatures(docs), "signatures")
    sets = signed.where("n_shingles > 0").groupBy("set_digest").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n"))
    copies = written(sets.where("n > 1").select("set_digest", "class_id"), "equal-sets")
    classed = signed.join(copies, "set_digest", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    groups = similar_groups(classed.where("doc_id = class_id"), docs)
    return (
        classed.select("doc_id", "n_shingles", "class_id")
        .join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with one of the rows that share ``doc_id`` and text.

    Texts are compared only where an id occurs more than once.
    """
    ids = written(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if ids.isEmpty():
        return docs
    once = docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(ids, "doc_id", "left_anti").unionByName(once)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, with the columns they came with.

    A row that occurs several times is one document.
    """
    docs = without_repeated_rows(docs)
    copies = written(near_duplicates(docs).where("not kept").select("doc_id"), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
