"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Text is folded first: letters of other alphabets that look Latin, and digits
and signs that stand in for letters, become the letter they imitate. From
labelled documents the lexicon takes whole words and word beginnings (which
cover inflected forms) that occur far more often in toxic ones, each weighted
by its log-odds. Of these it keeps what explains toxic texts that few more
frequent terms explain, so words that merely keep company with insults, as in
copies of a toxic text, drop out. An Aho-Corasick automaton finds them all in one pass. Phrases
in which such a word is harmless are exceptions and cancel the matches they
cover. The sum is normalised by the length of the text.

Fitting reads at most :data:`MAX_LABELLED` labelled documents. Scores use the
text only. Defined results: null and empty texts score 0.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.context import read_table
from loomkit.llm.common import written

MAX_LABELLED = 50_000
MAX_TERMS = 5_000
STEMS = range(4, 9)
#: Terms that explain a toxic text well enough.
REASONS = 3
#: Letters of the Cyrillic and Greek alphabets, and the Latin letters that they look like.
LOOKALIKES = ("авеіјкмнорсѕтухԁһӏαβεικνορτυχ", "abeijkmhopcstyxdhlabeikvoptux")
#: Digits and signs written for letters.
STAND_INS = ("013457@$", "oieastas")
#: Harmless phrases around words that are often meant to insult.
EXCEPTIONS = ("clown fish", "trash can", "sore loser rule", "pathetic fallacy")

SEPARATORS = "".join(c for c in string.punctuation + string.whitespace if c not in STAND_INS[0])
FOLDING = str.maketrans("".join([LOOKALIKES[0], STAND_INS[0], SEPARATORS]), "".join([LOOKALIKES[1], STAND_INS[1], " " * len(SEPARATORS)]))


def fold(text: str | None) -> str:
    """Lower case, look-alikes as Latin letters, every separator a blank, blanks around."""
    return f" {(text or '').lower().translate(FOLDING)} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of `` stem`` and `` word `` terms, harmless phrases, and the density at which a text counts as toxic."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    threshold: float = 1.0


def terms(text: str | None) -> set[str]:
    """The terms that a text could add to a lexicon."""
    words = {w for w in fold(text).split(" ") if len(w) >= STEMS[0]}
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEMS if n <= len(w)}


def matcher(lexicon: Lexicon) -> Callable[[str | None], float]:
    """A function from a text to its length-normalised sum of weights."""
    automaton = ahocorasick.Automaton()
    for term, weight in lexicon.weights.items():
        automaton.add_word(term, (len(term), weight))
    for phrase in lexicon.exceptions:
        automaton.add_word(fold(phrase), (len(fold(phrase)), None))
    if len(automaton):
        automaton.make_automaton()

    def density(text: str | None) -> float:
        if not text or not len(automaton):
            return 0.0
        folded = fold(text)
        found: dict[int, float] = {}
        harmless = []
        for last, (length, weight) in automaton.iter(folded):
            start = last + 1 - length
            if weight is None:
                harmless.append((start, last))
            else:
                found[start] = max(weight, found.get(start, 0.0))
        total = sum(w for at, w in found.items() if not any(a <= at < b for a, b in harmless))
        return total / math.sqrt(1 + len(folded) / 5_000)

    return density


def term_counts(labelled: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each term occurs; counted in part before the shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start : start + 1000]
                toxic: Counter = Counter()
                clean: Counter = Counter()
                for text, label in zip(part["text"], part["toxic"]):
                    (toxic if label else clean).update(terms(text))
                rows = [(t, toxic[t], clean[t]) for t in toxic.keys() | clean.keys()]
                yield pd.DataFrame(rows, columns=["term", "toxic", "clean"])

    counts = labelled.select("text", "toxic").mapInPandas(count, "term string, toxic long, clean long")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def explaining(candidates: dict[str, float], found: list[set[str]], least: float) -> dict[str, float]:
    """The candidates, taken in order, that occur in ``least`` texts with under :data:`REASONS` earlier ones.

    ``found`` has the candidates in each toxic text.
    """
    where: dict[str, list[int]] = {}
    for i, present in enumerate(found):
        for term in present:
            where.setdefault(term, []).append(i)
    kept: dict[str, float] = {}
    reasons = [0] * len(found)
    for term, weight in candidates.items():
        texts = where.get(term, [])
        if sum(reasons[i] < REASONS for i in texts) >= least:
            kept[term] = weight
            for i in texts:
                reasons[i] += 1
    return kept


def best_threshold(densities: Iterable[tuple[float, int]]) -> float:
    """The density above 0 that separates labelled texts best, of equals the lowest.

    A clean text above it counts as two errors, a toxic one below it as one.
    """
    ranked = sorted(densities, reverse=True)
    errors = best = sum(label for _, label in ranked)
    threshold = 1.0
    for (density, label), (below, _) in zip(ranked, ranked[1:] + [(0.0, 0)]):
        errors += -1 if label else 2
        if density > below and errors <= best:
            best, threshold = errors, (density + below) / 2
        if not below:
            break
    return threshold


def learn_lexicon(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """A lexicon from at most :data:`MAX_LABELLED` of the ``labels`` (``doc_id``, ``toxic`` 1 or 0).

    A term must be far too frequent in toxic texts for chance among so many
    terms, and occur in one of a hundred of them.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    labelled = written(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), "labelled-texts")
    sizes = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon({}, exceptions)
    share = n_toxic / (n_toxic + n_clean)
    a, b = F.col("toxic"), F.col("clean")
    weight = F.log((a + 0.5) / (n_toxic + 1)) - F.log((b + 0.5) / (n_clean + 1))
    surprise = a * F.log(a / (a + b) / share) + F.when(b > 0, b * F.log(b / (a + b) / (1 - share))).otherwise(0)
    chosen = (
        term_counts(labelled)
        .where((a >= max(3, n_toxic / 100)) & (weight > math.log(20)) & (surprise > math.log(1e6)))
        .orderBy(F.desc("toxic"), F.desc(F.length("term")), "term")
        .limit(MAX_TERMS)
        .select("term", weight.alias("weight"))
    )
    candidates = {row["term"]: row["weight"] for row in chosen.collect()}

    @F.pandas_udf("array<string>")
    def candidates_in(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(terms(text) & candidates.keys()) for text in texts], dtype="object")

    found = labelled.where("toxic = 1").select(candidates_in("text").alias("found")).collect()
    weights = explaining(candidates, [set(row["found"]) for row in found], max(2, n_toxic / 500))
    seen = labelled.select(density(F.col("text"), Lexicon(weights, exceptions)).alias("density"), "toxic").collect()
    return Lexicon(weights, exceptions, best_threshold((row["density"], row["toxic"]) for row in seen))


def density(text: Column, lexicon: Lexicon) -> Column:
    """The summed weights of a text column, normalised by length."""

    @F.pandas_udf("double")
    def densities(texts: pd.Series) -> pd.Series:
        return pd.Series(map(matcher(lexicon), texts), dtype="float64")

    return densities(text)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """From 0 to 1; 0.5 where the density reaches the lexicon's threshold."""
    found = density(text, lexicon)
    return found / (found + lexicon.threshold)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out labels."""
    docs = read_table(spark, tables_dir, "documents")
    lexicon = learn_lexicon(docs, read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that do not count as toxic, with the columns they came with."""
    lexicon = learn_lexicon(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity(F.col("text"), lexicon) < 0.5)
