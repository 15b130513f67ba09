"""Removing passages that occur more than once, by refining buckets of text positions.

Suffix sorting by bucket refinement starts from buckets of equal q-grams and
splits them by what follows at later offsets, until a bucket is settled. Here
only repeats of a fixed length matter, which allows two savings. Not every
position takes part: of the q-grams in a window, the one with the least hash
is its anchor, so equal windows have equal anchors, and neighbouring windows
with one anchor form a run. And a bucket is settled as soon as it is decided
whether its windows are repeated:

1. Runs are put into buckets by the q-gram at their anchor. Buckets with one
   run are unique text and drop out.
2. Inside a bucket, runs with equal text from the first window's start to the
   last one's end are repeated as a whole. Each such class goes on as one run.
3. Classes that differ are split into short ranges of windows, bucketed by the
   text that all windows of the range share, and refined like runs; ranges
   that still differ are refined as single windows.

Only hashes are shuffled until the last step, which cuts the texts. Matches
never cross documents. Defined results: null and empty texts have no bytes;
texts shorter than a window are kept whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.context import read_table
from loomkit.llm.common import written
from loomkit.llm.near_dup import mixed

LENGTH = 400
#: Bytes of the windows that find passages of :data:`WORDS` words, which may be shorter than :data:`LENGTH`.
SHORT = 200
WORDS = 50
GRAM = 64
#: Windows per range when differing runs are split.
RANGE = 16
#: Window starts handled at once, which bounds memory for very long texts.
BLOCK = 1 << 18
RUNS = "doc_id long, anchor long, first long, last long, bucket long, body long"
#: ``run`` is the first window of the run that a piece lies in. Runs that meet at a block's border can share their anchor.
PIECES = "doc_id long, run long, first long, last long, n long, bucket long, body long"
TEXTS = "doc_id long, anchor long, first long, last long, n long, text binary"
#: Runs whose texts, each shorter than two windows, fill a block.
RUNS_AT_ONCE = BLOCK // (2 * LENGTH)

_random = np.random.default_rng(7)
BYTE_VALUES = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up = np.full(BLOCK + 2 * LENGTH + 1, BASE, np.uint64)
    down = np.full(len(up), pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class RangeHashes:
    """Hashes of any ranges of a byte string, from one running sum."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def block_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, first and last window, bucket and body of the runs in a block."""
    hashes = RangeHashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    place = np.uint64(20)
    ranked = (grams >> place << place) | at.astype(np.uint64)
    anchors = (sliding_least(ranked, length - GRAM + 1) & np.uint64((1 << 20) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    last = np.append(first[1:], len(anchors)) - 1
    anchor = anchors[first]
    return anchor, first, last, grams[anchor].view(np.int64), hashes.of(first, last + length).view(np.int64)


def text_runs(text: str | None, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    for start in range(0, len(data) - length + 1, BLOCK):
        anchor, first, last, bucket, body = block_runs(data[start : start + BLOCK + length - 1], length)
        yield anchor + start, first + start, last + start, bucket, body


def numbered(names: str, parts: list[tuple]) -> pd.DataFrame:
    """Arrays of equal length per part, joined to the columns that a schema names."""
    return pd.DataFrame(dict(zip((c.split()[0] for c in names.split(", ")), map(np.concatenate, zip(*parts)))))


def runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of every document, see :data:`RUNS`."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [
                (np.full(len(run[0]), doc_id), *run) for doc_id, text in zip(batch["doc_id"], batch["text"]) for run in text_runs(text, length)
            ]
            if parts:
                yield numbered(RUNS, parts)

    return docs.select("doc_id", "text").mapInPandas(find, RUNS)


def contexts(docs: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """``chosen`` runs with the text that their windows cover."""
    lists = chosen.groupBy("doc_id").agg(*[F.collect_list(c).alias(c) for c in ("anchor", "first", "last", "n")])

    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, held = [], 0
            for doc_id, text, *columns in batch[["doc_id", "text", "anchor", "first", "last", "n"]].itertuples(index=False):
                data = text.encode("utf-8", "surrogatepass")
                texts = np.array([data[a : b + length] for a, b in zip(columns[1], columns[2])], dtype=object)
                parts.append((np.full(len(texts), doc_id), *columns, texts))
                held += len(texts)
                if held > 16 * RUNS_AT_ONCE:
                    yield numbered(TEXTS, parts)
                    parts, held = [], 0
            if parts:
                yield numbered(TEXTS, parts)

    joined = docs.select("doc_id", "text").join(lists, "doc_id")
    return joined.mapInPandas(cut_out, TEXTS)


def range_pieces(texts: pd.DataFrame, length: int) -> tuple[np.ndarray, ...]:
    """The ranges of a block of runs, as columns of :data:`PIECES`."""
    doc_id, anchor, first, last, n = (texts[c].to_numpy() for c in ("doc_id", "anchor", "first", "last", "n"))
    hashes = RangeHashes(np.frombuffer(b"".join(texts["text"]), np.uint8))
    lengths = last - first + length
    shift = np.cumsum(lengths) - lengths - first
    step = (anchor - last) // RANGE
    counts = (anchor - first) // RANGE - step + 1
    run = np.repeat(np.arange(len(texts)), counts)
    steps = np.arange(len(run)) + (step - np.cumsum(counts) + counts)[run]
    latest = anchor[run] - steps * RANGE
    low, high = np.maximum(latest - RANGE + 1, first[run]), np.minimum(latest, last[run])
    at = shift[run]
    shared = hashes.of(latest + at, latest - RANGE + 1 + length + at)
    bucket = mixed(shared + steps.astype(np.uint64)).view(np.int64)
    return doc_id[run], first[run], low, high, n[run], bucket, hashes.of(low + at, high + length + at).view(np.int64)


def ranges(texts: DataFrame, length: int) -> DataFrame:
    """Runs split into ranges that lie alike around the anchor, bucketed by the text all windows share."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), RUNS_AT_ONCE * 16):
                block = batch.iloc[start : start + RUNS_AT_ONCE * 16]
                yield numbered(PIECES, [range_pieces(block.iloc[i : i + RUNS_AT_ONCE], length) for i in range(0, len(block), RUNS_AT_ONCE)])

    return texts.mapInPandas(split, PIECES)


def windows(texts: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """Single windows of the ``chosen`` ranges."""
    lists = chosen.groupBy("doc_id", "run").agg(*[F.collect_list(c).alias(f"range_{c}") for c in ("first", "last", "n")])

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["doc_id", "run", "text", "range_first", "range_last", "range_n"]
        for batch in batches:
            parts, held = [], 0
            for doc_id, run, text, lows, highs, counts in batch[columns].itertuples(index=False):
                at = np.concatenate([np.arange(a, b + 1) for a, b in zip(lows, highs)])
                body = RangeHashes(np.frombuffer(text, np.uint8)).of(at - run, at - run + length).view(np.int64)
                n = np.repeat(counts, np.subtract(highs, lows) + 1)
                parts.append((*(np.full(len(at), x) for x in (doc_id, run)), at, at, n, body, body))
                held += len(at)
                if held > BLOCK:
                    yield numbered(PIECES, parts)
                    parts, held = [], 0
            if parts:
                yield numbered(PIECES, parts)

    return texts.select("doc_id", F.col("first").alias("run"), "text").join(lists, ["doc_id", "run"]).mapInPandas(split, PIECES)


def members(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """The ``rows`` whose ``keys`` are among those of ``groups``.

    A very frequent passage can put a large part of the rows into one group.
    The keys are written first, so that they meet the rows straight from a
    shuffle or a broadcast: Spark deals a large group to several tasks only
    in joins whose sides have no aggregation after the shuffle.
    """
    return rows.join(written(groups.select(*keys), "group-keys"), keys, "left_semi")


def refined(pieces: DataFrame, purpose: str) -> tuple[DataFrame, DataFrame]:
    """Splits buckets by body: the repeated pieces, and what stands for each class of buckets that differ inside.

    ``n`` counts the places that a piece stands for.
    """
    place = F.struct(*[c for c in pieces.columns if c not in ("n", "bucket", "body")])
    classes = pieces.groupBy("bucket", "body").agg(F.sum("n").alias("places"), F.min(place).alias("place"))
    classes = written(classes, f"{purpose}-classes")
    differing = classes.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    repeated = classes.where("places > 1")
    spans = members(pieces, repeated, ["bucket", "body"]).where("n = 1").select("doc_id", "first", "last")
    chosen = members(classes, differing, ["bucket"]).select("place.*", F.least("places", F.lit(2)).alias("n"))
    return written(spans, f"{purpose}-spans"), written(chosen, f"{purpose}-chosen")


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Ranges of window starts (``doc_id``, ``first``, ``last``) whose next ``length`` bytes start elsewhere too."""
    found = written(runs(docs, length), "runs")
    shared = found.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = written(members(found, shared, ["bucket"]).withColumn("n", F.lit(1).cast("long")), "shared-runs")
    whole, chosen = refined(shared, "run")
    texts = written(contexts(docs, chosen, length), "run-texts")
    parts, chosen = refined(written(ranges(texts, length), "ranges"), "range")
    single, _ = refined(written(windows(texts, chosen, length), "windows"), "window")
    return whole.union(parts).union(single)


def without_spans(text: str | None, firsts: np.ndarray | None, lasts: np.ndarray | None, length: int = LENGTH) -> tuple[bytes, int, int]:
    """The bytes outside all windows, how many lay inside, and in how many stretches.

    Stretches of windows shorter than :data:`LENGTH` stay in the text unless
    they reach that length or have :data:`WORDS` words.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    if firsts is None or not len(firsts):
        return data, 0, 0
    order = np.argsort(firsts)
    starts, ends = firsts[order], np.maximum.accumulate(lasts[order] + length)
    new = np.append(True, starts[1:] > ends[:-1])
    starts, ends = starts[new], ends[np.append(new[1:], True)]
    if length < LENGTH:
        passage = np.array([b - a >= LENGTH or len(data[a:b].split()) >= WORDS for a, b in zip(starts, ends)])
        starts, ends = starts[passage], ends[passage]
    kept = b"".join([data[a:b] for a, b in zip([0, *ends], [*starts, len(data)])])
    return kept, len(data) - len(kept), len(starts)


def with_windows(docs: DataFrame, length: int) -> tuple[DataFrame, str]:
    """``docs`` with the repeated windows of each document as arrays ``firsts`` and ``lasts``, in a struct whose name is returned.

    No column of ``docs`` has that name.
    """
    name = "repeats" + "_" * max(map(len, docs.columns))
    lists = repeated_windows(docs, length).groupBy("doc_id").agg(F.struct(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts")).alias(name))
    return docs.join(written(lists, "repeated-windows"), "doc_id", "left"), name


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document its bytes, what is removed from it, and a digest of the rest."""

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def report(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for kept, removed, spans in map(without_spans, texts, firsts, lasts):
            rows.append((len(kept) + removed, removed, spans, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found, repeats = with_windows(docs.select("doc_id", "text"), LENGTH)
    return found.select("doc_id", report("text", f"{repeats}.firsts", f"{repeats}.lasts").alias("report")).select("doc_id", "report.*")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more that occur again."""
    return repeat_report(read_table(spark, tables_dir, "documents"))


def drop_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without repeated passages; bytes of cut characters go too.

    A passage is a stretch of 50 words or of 400 bytes, in which every 200
    bytes also start elsewhere. Texts without blanks are judged by bytes alone.
    """

    @F.pandas_udf("string")
    def rest(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.Series:
        kept = (without_spans(*row, SHORT) for row in zip(texts, firsts, lasts))
        return pd.Series([None if t is None else k.decode("utf-8", "ignore") for t, (k, _, _) in zip(texts, kept)], dtype="object")

    found, repeats = with_windows(docs, SHORT)
    cut = found.withColumn("text", rest("text", f"{repeats}.firsts", f"{repeats}.lasts"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)
