"""Which tokens of two tokenizers cover the same text, and which pairs belong together.

Both tokenizers cut a text into byte ranges. Sorted by their starts, with a
running maximum of the ends, the ranges coalesce into groups: a new one opens
where a start reaches the maximum. Within a group every further token overlaps
the token of the other side that is still open, which gives all links.

How often two ids are linked is counted over the whole corpus. Documents are
kept in blocks of a few megabytes; each block asks only for the pairs that it
holds, so neither the count table nor the links of all documents ever have to
fit in one place.

Defined results: a text has no tokens if it is null or empty, or if either
tokenizer loses or changes bytes of it; repeated rows count as often as they
occur.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomkit.context import read_table
from loomkit.llm.common import written
from loomkit.llm.packing import WORD_PATTERN
from loomkit.llm.vocabularies import byte_symbols, read_vocabulary

#: Bytes of text aligned at once, and those whose links are looked up together.
CHUNK, BLOCK = 1 << 20, 1 << 24
COUNTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"


class Tokenizers:
    """A byte-level BPE (A) and a sentencepiece file (B), with the bytes of each of their tokens."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.byte_level = byte_level
        model = json.loads(byte_level)
        special = {t["content"] for t in model["added_tokens"]}
        byte_of = {symbol: byte for byte, symbol in byte_symbols().items()}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("aligned", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + len(special) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))
        ]
        self.lengths_a, self.lengths_b = (np.array([*map(len, tokens)]) for tokens in (self.a_bytes, self.b_bytes))
        ids = [str(i) for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        #: Every id after each separator: within a side, before side B, before a group.
        self.labels = np.array([separator + i for separator in ",|;" for i in ids], dtype=object)

    @cached_property
    def slow(self) -> Tokenizer:
        """Takes the texts that the fast encoder gives up on: very long runs of blanks."""
        tokenizer = Tokenizer.from_str(self.byte_level.decode())
        tokenizer.encode_special_tokens = True
        return tokenizer

    def ids(self, text: str | None) -> tuple[list[int], list[int]]:
        """The text's ids on both sides, or none if they do not spell it."""
        if not text:
            return [], []
        led = " " + text
        try:
            a = self.a.encode_ordinary(led)
        except ValueError:
            a = self.slow.encode(led, add_special_tokens=False).ids
        b = self.b.encode(text)
        data = led.encode("utf-8", "surrogatepass")
        spelled = all(b"".join(map(t.__getitem__, i)) == data for t, i in ((self.a_bytes, a), (self.b_bytes, b)))
        return (a, b) if spelled else ([], [])

    def code(self) -> np.dtype:
        """The smallest type that holds an id pair: ``a * len(b_bytes) + b``."""
        return np.min_scalar_type(len(self.a_bytes) * len(self.b_bytes))


@lru_cache(maxsize=1)
def loaded(byte_level: bytes, pieces: bytes) -> Tokenizers:
    """The tokenizers of two files, made once in every worker."""
    return Tokenizers(byte_level, pieces)


def align(texts: list[str | None], tokenizers: Tokenizers) -> Iterator[tuple]:
    """Per text its numbers of A tokens, B tokens, groups and links, the groups as text, and the linked pairs.

    The texts are laid end to end and aligned at once: a text's end closes all groups.
    """
    sides = [tokenizers.ids(text) for text in texts]
    numbers = np.array([(len(a), len(b)) for a, b in sides]).reshape(-1, 2)
    a, b = (np.array([i for side in sides for i in side[k]], dtype=np.int64) for k in (0, 1))
    ids, border = np.concatenate([a, b]), len(a)
    lengths = np.concatenate([tokenizers.lengths_a[a], tokenizers.lengths_b[b]])
    ends = np.concatenate([np.cumsum(lengths[:border]), np.cumsum(lengths[border:])])
    starts = ends - lengths
    order = np.lexsort((np.arange(len(ids)) >= border, starts))
    from_b, reach = order >= border, np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), bool)
    opens[1:] = starts[order[1:]] >= reach[:-1]

    latest_a = np.maximum.accumulate(np.where(from_b, 0, order))[~opens]
    latest_b = np.maximum.accumulate(np.where(from_b, order, 0))[~opens]
    pairs = (ids[latest_a] * len(tokenizers.b_bytes) + ids[latest_b]).astype(tokenizers.code())

    place = 2 * np.cumsum(opens) + from_b
    by_group = np.argsort(place, kind="stable")
    step = np.diff(place[by_group], prepend=-1)
    separator = np.where(step == 0, 0, np.where(from_b[by_group], 1, 2))
    labels = tokenizers.labels[separator * (len(tokenizers.labels) // 3) + ids[order[by_group]]]

    last = np.cumsum(numbers.sum(axis=1))
    linked = np.append(0, np.cumsum(~opens))
    for (n_a, n_b), end in zip(numbers.tolist(), last.tolist()):
        start = end - n_a - n_b
        low, high = int(linked[start]), int(linked[end])
        yield n_a, n_b, n_a + n_b - (high - low), high - low, "".join(labels[start:end])[1:], pairs[low:high]


def chunks(texts: list[str | None]) -> Iterator[slice]:
    """Runs of texts with about :data:`CHUNK` characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def aligned_blocks(docs: DataFrame, files: tuple[bytes, bytes], digests: bool) -> DataFrame:
    """:data:`COUNTS` of every document, its ``links`` as packed id pairs, and the ``block`` it belongs to."""
    schema = f"{COUNTS}, links binary, block long"
    names = [column.split()[0] for column in schema.split(", ")]
    kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, block, size = loaded(*files), TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for run in chunks(texts):
                rows = []
                for *counts, groups, pairs in align(texts[run], tokenizers):
                    if digests and groups:
                        groups = hashlib.sha256(groups.encode()).hexdigest()
                    rows.append((*counts, groups, pairs.tobytes()))
                columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
                ids = batch.column("doc_id")[run.start : run.stop]
                yield pa.RecordBatch.from_arrays([ids, *columns, pa.array([block] * len(rows), pa.int64())], names)
                size += sum(len(text or "") for text in texts[run])
                if size >= BLOCK:
                    block, size = block + 1, 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align_batches, schema)


def linked_pairs(aligned: DataFrame, code: np.dtype) -> DataFrame:
    """How often each ``pair`` of ids is linked in each ``block``; a block can come in parts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            for block in np.unique(blocks):
                links = b"".join(batch.column("links").filter(pa.array(blocks == block)).to_pylist())
                pairs, n = np.unique(np.frombuffer(links, code), return_counts=True)
                columns = [np.full(len(pairs), block), pairs.astype("int64"), n]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["block", "pair", "n"])

    return aligned.select("block", "links").mapInArrow(count, "block long, pair long, n long")


def align_documents(docs: DataFrame, byte_level: bytes, pieces: bytes, digests: bool = False) -> DataFrame:
    """The groups of all ``docs`` and how usual their links are.

    Adds to :data:`COUNTS` ``n_best``, the links whose pair is the most frequent
    one of its B id, and ``count_sum``, the corpus-wide counts of all links.
    ``groups`` reads ``a1,a2|b1;a3|b2,b3``; with ``digests`` its SHA-256 takes its place.
    """
    tokenizers = loaded(byte_level, pieces)
    code, size_b = tokenizers.code(), len(tokenizers.b_bytes)
    aligned = written(aligned_blocks(docs, (byte_level, pieces), digests), "aligned")
    pairs = written(linked_pairs(aligned, code), "linked-pairs")
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("total"))
    most = F.max("total").over(Window.partitionBy(F.col("pair") % size_b))
    totals = written(totals.withColumn("best", F.col("total") == most), "pair-totals")
    asked = pairs.select("block", "pair").join(totals, "pair")
    names = [column.split()[0] for column in COUNTS.split(", ")]

    def look_up(documents: pa.Table, found: pa.Table) -> pa.Table:
        pair, first = np.unique(found.column("pair").to_numpy(), return_index=True)
        total, best = (found.column(c).to_numpy()[first] for c in ("total", "best"))
        rows = []
        for links in documents.column("links").to_pylist():
            at = np.searchsorted(pair, np.frombuffer(links, code))
            rows.append((int(best[at].sum()), int(total[at].sum())) if len(at) else (0, 0))
        out = documents.select(names)
        for i, name in enumerate(("n_best", "count_sum")):
            out = out.append_column(name, pa.array([row[i] for row in rows], pa.int64()))
        return out

    schema = f"{COUNTS}, n_best long, count_sum long"
    return aligned.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(look_up, schema)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    files = (read_vocabulary(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_documents(read_table(spark, tables_dir, "documents"), *files, digests=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
