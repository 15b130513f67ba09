"""Quality rules whose cutoffs keep the loss of good documents under control.

A document first meets two fixed conditions on length and repetition. What
remains is judged by shares that junk drives up (symbols, punctuation,
repeated lines and words). The cutoff of each share is not guessed: for every
stratum, labelled documents show how many good ones a cutoff would reject, and
only cutoffs are used whose true rejection rate is below a stated limit with a
stated confidence (exact binomial test). The cutoffs of one share are tested
from the most lenient on until one fails, which needs no correction; all
strata and shares divide the confidence among them (Bonferroni). So the
guarantee holds for the whole set.

Defined results: null and empty texts have no words and fail the fixed
conditions; a null stratum is a stratum of its own; a stratum without enough
labels gets no cutoffs and keeps what passes the fixed conditions.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.context import read_table
from loomkit.llm.common import written

WHITE_SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_punctuation long, n_lines long, n_dup_lines long, n_repeat_words long"

#: Shares that a rule may put a cutoff on, from the measures of a text.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}


@dataclass(frozen=True)
class RiskLimits:
    """What the chosen cutoffs guarantee, and how finely they are searched.

    With probability ``confidence``, no stratum loses more than
    ``max_false_rejection`` of its good documents to all rules together.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    steps: int = 100
    #: A cutoff must reject this many times more of the bad than of the good.
    least_gain: float = 10.0


def repeated_words(words: list) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict = {}
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        j = first.setdefault(window, i)
        if j != i:
            covered[i : i + 3] = covered[j : j + 3] = b"\1\1\1"
    return sum(covered)


def measure(text: str | None) -> tuple[int, ...]:
    """The values of :data:`MEASURES`; words are runs without ASCII white space."""
    if not text:
        return (0,) * 7
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        sum(map(text.count, string.punctuation)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def text_measures(text: Column) -> Column:
    """A struct of :data:`MEASURES` for a text column.

    Filters on it would be moved below other steps and measure every text once
    more, in further Python workers; Spark leaves nondeterministic functions alone.
    """

    @F.pandas_udf(MEASURES)
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=[c.split()[0] for c in MEASURES.split(", ")])

    return measures.asNondeterministic()(text)


def base_failed(m: str) -> Column:
    """Too short, or mostly repeated words; ``m`` prefixes the measures' names."""
    return (F.col(f"{m}n_words") < 50) | (100 * F.col(f"{m}n_repeat_words") > 50 * F.col(f"{m}n_words"))


def step(name: str, m: str, steps: int) -> Column:
    """A share as a whole number of steps from 0 to ``steps``, rounded up."""
    part, whole = (F.col(m + c) for c in SHARES[name])
    return F.when(part == 0, 0).otherwise(F.least(F.ceil(part * steps / whole), F.lit(steps))).cast("int")


def binomial_tail(n: int, k: int, p: float) -> float:
    """The chance of at most ``k`` successes in ``n`` trials; 1 where ``k`` is not below the mean."""
    if k >= n * p:
        return 1.0
    term = math.exp(
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    )
    total = term
    while k > 0 and term > total * 1e-16:
        term *= k * (1 - p) / ((n - k + 1) * p)
        total += term
        k -= 1
    return total


def best_cutoff(histogram: pd.DataFrame, limit: float, error: float, least_gain: float) -> int | None:
    """The step from which on to reject, or None if no cutoff is safe and useful.

    ``histogram`` has the good and bad documents per step of one share.
    """
    steps = histogram.sort_values("step", ascending=False)
    n_good, n_bad = int(steps["good"].sum()), int(steps["bad"].sum())
    best, cutoff, good, bad = 0.0, None, 0, 0
    for step, g, b in steps[["step", "good", "bad"]].itertuples(index=False):
        good, bad = good + int(g), bad + int(b)
        if binomial_tail(n_good, good, limit) > error:
            break
        gain = bad / max(n_bad, 1) - least_gain * good / n_good
        if gain > best:
            best, cutoff = gain, int(step)
    return cutoff


def learn_cutoffs(measured: DataFrame, labels: DataFrame, limits: RiskLimits = RiskLimits()) -> DataFrame:
    """One row per stratum with the least rejected step (or null) of each share.

    Uses all rows of ``labels`` (``doc_id``, ``quality`` 1 or 0) whose documents
    pass the fixed conditions. Only counts per stratum, share and step are
    gathered.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", (F.col("quality") == 1).alias("good"))
    cells = F.array(*[F.struct(F.lit(name).alias("rule"), step(name, "", limits.steps).alias("step")) for name in SHARES])
    counts = written(
        measured.where(~base_failed(""))
        .join(known, "doc_id")
        .select("stratum", "good", F.explode(cells).alias("cell"))
        .groupBy("stratum", "cell.rule", "cell.step")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")),
        "rule-counts",
    )
    sequences = max(counts.select("stratum").distinct().count(), 1) * len(SHARES)
    limit, error = limits.max_false_rejection / len(SHARES), (1 - limits.confidence) / sequences
    least_gain = limits.least_gain

    def choose(key: tuple, histogram: pd.DataFrame) -> pd.DataFrame:
        found = {name: best_cutoff(rows, limit, error, least_gain) for name, rows in histogram.groupby("rule")}
        return pd.DataFrame([{"stratum": key[0], **{name: found.get(name) for name in SHARES}}]).astype(
            {name: "Int32" for name in SHARES}
        )

    schema = "stratum string, " + ", ".join(f"{name} int" for name in SHARES)
    return written(counts.groupBy("stratum").applyInPandas(choose, schema), "rule-cutoffs")


def judge(measured: DataFrame, cutoffs: DataFrame, m: str = "", limits: RiskLimits = RiskLimits()) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``; ``m`` prefixes the measures' names."""
    least = cutoffs.select("stratum", *[F.col(name).alias(f"least_{name}") for name in SHARES])
    rejected = base_failed(m)
    for name in SHARES:
        rejected |= F.coalesce(step(name, m, limits.steps) >= F.col(f"least_{name}"), F.lit(False))
    return measured.join(least, "stratum", "left").withColumns({"base_failed": base_failed(m), "kept": ~rejected})


def measured_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, the stratum (language) and the measures of every document, computed once."""
    found = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), text_measures(F.col("text")).alias("m"))
    return written(found.select("doc_id", "stratum", "m.*"), "text-measures")


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is fit for training."""
    measured = measured_documents(read_table(spark, tables_dir, "documents"))
    cutoffs = learn_cutoffs(measured, read_table(spark, tables_dir, "labels"))
    return judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_punctuation", "n_lines"
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass, with the columns they came with.

    The cutoffs come from small rows of counts; the texts are then judged in
    place, without being shuffled.
    """
    cutoffs = learn_cutoffs(measured_documents(docs), read_table(spark, tables_dir, "labels"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    judged = docs.select(row, F.coalesce("lang", F.lit("")).alias("stratum"), text_measures(F.col("text")).alias("m"))
    return judge(judged, cutoffs, "m.").where("kept").select("document.*")
