"""Packing token sequences of documents into training sequences of a fixed length.

Documents are tokenized where they lie; only their lengths and checksums travel.
Pieces are dealt to shards of about equal size by a hash, and every shard is
packed in one task: best fit, longest first, then a local search. The search
takes the emptiest sequence and hands its pieces to other underfull ones, by
moving one, by exchanging one for a shorter one, or two for one. Each step
raises the sum of squared fills, and ends with a sequence less when the emptiest
has nothing left. A shard wastes less than a sequence more than one big packing
would, whatever the size of the input.

Defined results: a null text is an empty one, which still has its end token;
repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomkit.context import read_table
from loomkit.llm.common import written
from loomkit.llm.vocabularies import byte_symbols, read_vocabulary

#: How byte-level vocabularies of this family cut a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
SHARD_PIECES = 50_000
#: Sequences looked at for one exchange, and fruitless searches before a shard is done.
PARTNERS, PATIENCE = 300, 40


@lru_cache(maxsize=2)
def text_encoder(vocabulary: bytes) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, from a tokenizers file of a byte-level BPE.

    The ids must follow the order of the merges. The fast encoder gives up on
    very long runs of blanks; the tokenizers library then takes the text.
    """
    model = json.loads(vocabulary)
    byte_of = {symbol: byte for byte, symbol in byte_symbols().items()}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
    fast = tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    # built at its first use, since it needs much memory
    slow = lru_cache(maxsize=1)(lambda: Tokenizer.from_str(vocabulary.decode()))

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(slow().encode(text, add_special_tokens=False).ids, "uint32")

    return encode


def token_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces of at most ``capacity`` tokens of every document, see :data:`PIECES`.

    A document is its text's ids and ``end_id``. All pieces of a longer one but
    the first are full.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text or ""), end_id).astype("<u4")
                n = len(ids)
                bounds = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [
                    (doc_id, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
                ]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: each item, longest first, goes where it leaves least room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[number].append(item)
        else:
            room, number = capacity, len(bins)
            bins.append([item])
        with_room[room - length].append(number)
        rooms |= 1 << (room - length)
    return bins


def hand_over(donor: list[int], others: list[list[int]], room: list[int], lengths: list[int]) -> int:
    """One step that fills another bin from ``donor``; returns the tokens it gave away, or 0.

    ``others`` are underfull bins and ``room`` their free tokens.
    """
    singles = [([x], lengths[x]) for x in donor]
    pairs = [([x, y], lengths[x] + lengths[y]) for i, x in enumerate(donor) for y in donor[i + 1 : i + 20]]
    for k, other in enumerate(others):
        for given, size in singles:
            if size <= room[k]:
                return exchange(donor, other, room, k, given, [], size)
    for offers in (singles, pairs):
        for k, other in enumerate(others):
            for given, size in offers:
                for back in other:
                    if 0 < size - lengths[back] <= room[k]:
                        return exchange(donor, other, room, k, given, [back], size - lengths[back])
    return 0


def exchange(donor: list[int], other: list[int], room: list[int], k: int, given: list[int], back: list[int], gain: int) -> int:
    for item in given:
        donor.remove(item)
    for item in back:
        other.remove(item)
    donor += back
    other += given
    room[k] -= gain
    return gain


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search: empty the emptiest bins into other underfull ones while that can save a bin."""
    fill = [sum(lengths[i] for i in items) for items in bins]
    least = -(-sum(fill) // capacity)
    order = sorted(range(len(bins)), key=fill.__getitem__)
    fruitless = 0
    while len(order) > least and fruitless < PATIENCE and fruitless < len(order) - 1:
        donor = order[fruitless]
        partners = [b for b in order[fruitless + 1 :] if fill[b] < capacity][:PARTNERS]
        room = [capacity - fill[b] for b in partners]
        others = [bins[b] for b in partners]
        while bins[donor] and (gain := hand_over(bins[donor], others, room, lengths)):
            fill[donor] -= gain
        for b, r in zip(partners, room):
            fill[b] = capacity - r
        if bins[donor]:
            fruitless += 1
        else:
            order.remove(donor)
            order.sort(key=fill.__getitem__)
            fruitless = 0
    return [bins[b] for b in order]


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` given to each row.

    ``length`` must lie between 1 and ``capacity``. The input is read twice, so
    pass rows that are cheap to read again.
    """
    shards = -(-pieces.count() // SHARD_PIECES) or 1
    columns = pieces.columns

    def pack_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(columns, ignore_index=True)
        lengths = rows["length"].tolist()
        sequence, offset = np.zeros(len(rows), "int64"), np.zeros(len(rows), "int64")
        for number, items in enumerate(improve(best_fit(lengths, capacity), lengths, capacity)):
            at = 0
            for item in items:
                sequence[item], offset[item] = (key[0] << 32) + number, at
                at += lengths[item]
        return rows[columns].assign(sequence_id=sequence, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    shard = F.pmod(F.xxhash64(*pieces.columns), F.lit(shards)).alias("shard")
    return pieces.groupBy(shard).applyInPandas(pack_shard, f"{schema}, sequence_id long, offset long")


def pack_texts(docs: DataFrame, capacity: int = 2048, tokenizers: str | None = None) -> DataFrame:
    """Token pieces of all ``docs`` with their place in the packed sequences."""
    vocabulary = read_vocabulary("byte_bpe_50k.json", tokenizers)
    return pack(written(token_pieces(docs, vocabulary, capacity), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens laid out in as few sequences of 2,048 tokens as possible."""
    return pack_texts(read_table(spark, tables_dir, "documents"))


def pack_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training sequences that the documents of a pipeline end in."""
    return pack_texts(docs)
