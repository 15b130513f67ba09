"""BPE encoding and decoding with a deterministic automaton over tokens.

The automaton reads sequences of tokens and accepts those that byte-pair
merging can produce. It starts with one state that loops on every base symbol.
Each merge (u, v) -> w then adds a gadget: after u, v is no longer allowed; w
may stand wherever u could; and after w follows what could follow v. The state
after a token depends on that token alone, so states are named by tokens. A
full table would have billions of arcs, nearly all unused; an arc is therefore
worked out from the gadgets at its first use and then kept in the table.

A word has exactly one accepted sequence, which a scan that prefers long tokens
finds with few table lookups: a trie gives the longest token at a place, and each
token knows the next shorter one that starts like it. Decoding emits the labels
of the arcs.

Defined results: a null text is an empty one and has no tokens; special tokens
written in a text are recognised, as the tokenizer does.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from loomkit.context import read_table
from loomkit.llm.common import MEMO_ENTRIES, ChunkMemo
from loomkit.llm.vocabularies import byte_symbols, read_vocabulary

#: Marks the end of a word in one character, which stands for no byte.
END = "\0"
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
ENCODED = "doc_id long, n_tokens long, ids string, decoded string"
DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class MergeAutomaton:
    """Arcs between tokens, built from a vocabulary and its merges in order. Tokens at word ends close with :data:`END`."""

    def __init__(self, vocabulary: Iterable[str], merges: list[tuple[str, str]]):
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        #: The longest token that each start of a token begins with.
        self.longest: dict[str, str] = {}
        self.shorter: dict[str, str | None] = {}
        for token in sorted(vocabulary, key=len):
            self.trie.add_word(token)
            self.longest[token] = token
        self.span = max(map(len, self.longest))
        for token in list(self.longest):
            found = None
            for to in range(1, len(token)):
                found = self.longest.setdefault(token[:to], found) or found
            self.shorter[token] = found
        self.gadgets: dict[str, tuple[int, str, str]] = {}
        self.rank: dict[tuple[str, str], int] = {}
        for i, (left, right) in enumerate(merges, 1):
            self.rank.setdefault((left, right), i)
            self.gadgets.setdefault(left + right, (i, left, right))
        self.arcs: dict[tuple[str, str], bool] = {}

    def follows(self, state: str, token: str) -> bool:
        """Whether ``token`` has an arc from the state after ``state``.

        Goes back through the gadgets, youngest first, to the base symbols. An
        arc is gone if a merge took it away before the gadget that copied it.
        A merge that meets itself (u = v) joins the left pair first, so it
        counts as earlier for the right token and as later for the left one.
        """
        before = 2 * len(self.rank) + 2
        while True:
            if 2 * self.rank.get((state, token), before) < before:
                return False
            made, made_next = self.gadgets.get(state, (0,)), self.gadgets.get(token, (0,))
            if not made[0] and not made_next[0]:
                return True
            if made[0] >= made_next[0]:
                before, state = min(before, 2 * made[0]), made[2]
            else:
                before, token = min(before, 2 * made_next[0] + 1), made_next[1]

    def arc(self, state: str, token: str) -> bool:
        key = (state, token)
        found = self.arcs.get(key)
        if found is None:
            if len(self.arcs) > MEMO_ENTRIES:
                self.arcs.clear()
            found = self.arcs[key] = self.follows(state, token)
        return found

    def encode(self, symbols: str) -> list[str]:
        """The accepted tokens of a word."""
        word, span, arcs, shorter = symbols + END, self.span, self.arcs, self.shorter
        path: list[str] = []
        # no token is the mark alone
        dead = {len(symbols)}
        at, state = 0, None
        while at < len(word):
            ahead = word[at : at + span]
            token = self.longest[ahead[: self.trie.longest_prefix(ahead)]]
            while at + len(token) in dead or not (state is None or arcs.get((state, token)) or self.arc(state, token)):
                token = shorter[token]
                while token is None:
                    dead.add(at)
                    token = path.pop()
                    at -= len(token)
                    state = path[-1] if path else None
                    token = shorter[token]
            path.append(token)
            at += len(token)
            state = token
        return path


@lru_cache(maxsize=2)
def word_encoder(tokenizer: bytes) -> ChunkMemo:
    """A memo from text without blanks to its ids and its labels, each joined by blanks.

    ``tokenizer`` is a tokenizers file with lower-cased, NFC-normalised words, a
    mark at word ends and byte-level symbols.
    """
    parts = json.loads(tokenizer)
    model = parts["model"]
    end = model["end_of_word_suffix"]

    def marked(token: str) -> str:
        return token.removesuffix(end) + END if token.endswith(end) else token

    labels = {marked(token): token for token in model["vocab"]}
    decimals = {marked(token): str(i) for token, i in model["vocab"].items()}
    merges = [tuple(map(marked, m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
    automaton = MergeAutomaton(labels, merges)
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    specials = re.compile("(" + "|".join(map(re.escape, special)) + ")")
    symbol = byte_symbols()
    normalize = Tokenizer.from_str(tokenizer.decode()).normalizer.normalize_str

    def encode_word(word: str) -> tuple[str, str]:
        tokens = automaton.encode("".join(map(symbol.__getitem__, word.encode())))
        return " ".join([decimals[t] for t in tokens]), " ".join([labels[t] for t in tokens])

    words = ChunkMemo(encode_word, MEMO_ENTRIES // 2)

    def encode_chunk(chunk: str) -> tuple[str, str]:
        found = []
        for part in specials.split(chunk) if "<|" in chunk else (chunk,):
            if part in special:
                found.append((str(special[part]), part))
                continue
            if part.isascii():
                part = part.lower()
                if part.isalpha():
                    found.append(words[part])
                    continue
            elif max(part) < "ɐ":
                part = "".join(map(str.lower, unicodedata.normalize("NFC", part)))
            else:
                part = normalize(part)
            found += map(words.__getitem__, WORD.findall(part))
        words.trim()
        return found[0] if len(found) == 1 else (" ".join([x[0] for x in found]), " ".join([x[1] for x in found]))

    return ChunkMemo(encode_chunk)


def encode_text(encoder: ChunkMemo, text: str | None) -> tuple[int, str, str]:
    """The number of tokens, their decimal ids and the decoded text."""
    ids, labels = (" ".join(filter(None, parts)) for parts in zip(*map(encoder.__getitem__, (text or "").split(" "))))
    encoder.trim()
    return ids.count(" ") + 1 if ids else 0, ids, labels


def encode_texts(docs: DataFrame, tokenizer: bytes, digests: bool = False) -> DataFrame:
    """Token ids and decoded text of every document, see :data:`ENCODED`, or their SHA-256 digests."""
    schema = DIGESTS if digests else ENCODED
    names = [column.split()[0] for column in schema.split(", ")]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                n, *texts = encode_text(encoder, text)
                rows.append((doc_id, n, *([hashlib.sha256(t.encode()).hexdigest() for t in texts] if digests else texts)))
            yield pd.DataFrame(rows, columns=names)

    return docs.select("doc_id", "text").mapInPandas(encode, schema)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encode_texts(read_table(spark, tables_dir, "documents"), read_vocabulary("word_bpe_49k.json"), digests=True)
