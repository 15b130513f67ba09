"""Counting the tokens of texts under a sentencepiece BPE file, without making the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character
of a word. A Viterbi pass over the characters carries the number of pieces up to
each of them and the last piece. Scores of such a file are merge ranks, not
probabilities, so the tie rule decides which piece is right: merging is local, and
a row of pieces is the tokenizer's own exactly if every two neighbours, merged on
their own, stay these two. One piece at each character does.

No piece has a blank after another character, so no merge crosses the start of a
blank-led word: words are counted one by one and looked up in a memo.

Defined results: null and empty texts have no tokens; a character that no piece
covers counts as its UTF-8 bytes; a text that is not empty is led by one blank
more, as the file demands. Rows are counted one by one, so repeated rows have
equal counts, and other columns do not matter.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.context import read_table
from loomkit.llm.common import ChunkMemo
from loomkit.llm.vocabularies import read_vocabulary

#: What sentencepiece writes for a blank, and reads as one.
BLANK = "▁"
#: A word with the blanks before it; the last one has those after it too.
WORD = re.compile(r" +[^ ]+(?: ++\Z)?| +\Z")


def merge_scores(model: bytes) -> dict[str, float]:
    """The pieces that merging can make, with their scores; the highest is merged first."""
    file = sentencepiece.SentencePieceProcessor(model_proto=model)
    special = (file.is_control, file.is_unknown, file.is_byte, file.is_unused)
    return {file.id_to_piece(i): file.get_score(i) for i in range(len(file)) if not any(test(i) for test in special)}


def stay_apart(left: str, right: str, scores: dict[str, float]) -> bool:
    """Whether merging the characters of both pieces ends in just these two."""
    parts, border = [*left, *right], len(left)
    while len(parts) > 1:
        ranked = [(scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
        if not ranked:
            break
        at = -max(ranked)[1]
        if at == border - 1:
            return False
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        border -= at < border
    return parts == [piece for piece in (left, right) if piece]


class PieceCounter:
    """Counts the pieces of a word in one pass over its characters."""

    def __init__(self, model: bytes):
        self.scores = merge_scores(model)
        self.apart = ChunkMemo(lambda pair: stay_apart(*pair, self.scores))
        self.pieces = ahocorasick.Automaton()
        for piece in self.scores:
            if len(piece) > 1:
                self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()

    def count(self, word: str) -> int:
        ending: list[list[str]] = [[] for _ in word]
        for end, piece in self.pieces.iter(word):
            ending[end].append(piece)
        apart, last, counts = self.apart, [""], [0]
        for end, character in enumerate(word):
            for piece in ending[end]:
                start = end + 1 - len(piece)
                if apart[last[start], piece]:
                    last.append(piece)
                    counts.append(counts[start] + 1)
                    break
            else:
                last.append(character)
                counts.append(counts[end] + (1 if character in self.scores else len(character.encode())))
        apart.trim()
        return counts[-1]


@lru_cache(maxsize=2)
def word_counts(model: bytes) -> ChunkMemo:
    """The number of tokens of a word that starts with a blank."""
    counter = PieceCounter(model)
    return ChunkMemo(lambda word: counter.count(word.replace(" ", BLANK)))


def count_tokens(words: ChunkMemo, text: str | None) -> int:
    if not text:
        return 0
    total = sum(map(words.__getitem__, WORD.findall(" " + text.replace(BLANK, " "))))
    words.trim()
    return total


def token_count(text: Column, model: bytes) -> Column:
    """The number of tokens of a text column under a sentencepiece file."""

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        words = word_counts(model)
        return pd.Series([count_tokens(words, text) for text in texts], dtype="int64")

    return counts(text)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The length in tokens of every document, for budgeting a training mix."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", token_count(F.col("text"), read_vocabulary("piece_bpe_32k.model")).alias("n_tokens"))
