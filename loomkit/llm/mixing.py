"""A training mix in which every source has its target share, repeating as little as possible.

A document can belong to several sources. Documents are summed up by the set
of sources they belong to, their pattern, and a min-cost flow routes each
pattern's words to its sources' targets. Each further copy of a text costs more
than the one before, so the cheapest flow fills the targets with first copies,
then with second ones, and so on. What a pattern must give is then taken from
its documents: whole copies of all, and for the rest the documents with the
lowest seeded tickets. The ticket to stop at is found digit by digit from sums,
so no source is ever sorted or gathered.

Defined results: null and empty texts have no words; a null source is a source
of its own, the last in order; documents without sources are not taken; repeated
rows are taken alike; a rerun takes the same documents.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomkit.context import read_table
from loomkit.llm.common import written

#: Copies of a document in the mix, at most.
COPIES = 3
#: A ticket has so many digits of so many bits.
DIGITS, DIGIT_BITS = 3, 16
#: Sets of sources that documents may belong to. The plan holds one row for each; more are an error.
MOST_PATTERNS = 100_000
DEFAULT_WEIGHTS = (5.0, 2.0, 1.0)

Pattern = tuple[str, ...]
#: What is taken of a pattern: copies of all its documents, one more below the ticket ``stop``, and one per closing ticket.
PLAN = "pattern array<string>, copies long, stop long, closing array<long>"


def word_count(text: Column) -> Column:
    """Runs of characters other than blanks: each is rewritten to one character with the blanks after it."""
    marks = F.regexp_replace(F.ltrim(text, F.lit(" \t\n\v\f\r")), r"[^ \t-\r]+[ \t-\r]*", "w")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def named(source: Column) -> Column:
    """A source's name in a plan: ``=`` and the source, or nothing for null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sizes: Mapping[str, int], weights: Mapping[str, float], copies: int = COPIES) -> dict[str, float]:
    """Splits all words by weight. No target exceeds ``copies`` times its source; the rest share what it leaves."""
    rest, targets = float(sum(sizes.values())), dict.fromkeys(sizes, 0.0)
    active = {s for s in sizes if weights.get(s, 0) > 0}
    while active:
        share = rest / sum(weights[s] for s in active)
        full = {s for s in active if share * weights[s] > copies * sizes[s]}
        targets |= {s: float(copies * sizes[s]) if s in full else share * weights[s] for s in active}
        if not full:
            break
        rest -= copies * sum(sizes[s] for s in full)
        active -= full
    return targets


def way_to_room(pattern: Pattern, room: dict[str, int], feeding: dict[str, set], closed: set[str]) -> list:
    """The shortest chain pattern, source, pattern, ..., source that ends with room.

    A pattern further on gives up words at the source before it and sends them
    to the one after it. Sources that lead nowhere are closed: no later change
    can open them again.
    """
    came, queue = {pattern: None}, deque([pattern])
    while queue:
        giver = queue.popleft()
        for source in giver:
            if source in closed or source in came:
                continue
            came[source] = giver
            if room[source] > 0:
                chain = [source]
                while came[chain[-1]] is not None:
                    chain.append(came[chain[-1]])
                return chain[::-1]
            for other in sorted(feeding[source] - came.keys()):
                came[other] = source
                queue.append(other)
    closed.update(node for node in came if isinstance(node, str))
    return []


def route(sizes: Mapping[Pattern, int], quotas: Mapping[str, int], copies: int = COPIES) -> dict[Pattern, dict[str, int]]:
    """The words that each pattern gives to each of its sources, with as few further copies as possible.

    A min-cost flow by shortest paths: only copies cost anything, so all paths
    that start with a first copy come before those that need a second one.
    """
    room, closed = dict(quotas), set()
    flow: dict[Pattern, dict[str, int]] = {pattern: dict.fromkeys(pattern, 0) for pattern in sizes}
    feeding: dict[str, set] = {source: set() for source in quotas}
    for _ in range(copies):
        for pattern in sorted(sizes):
            left = sizes[pattern]
            while left and (chain := way_to_room(pattern, room, feeding, closed)):
                back = list(zip(chain[2::2], chain[1::2]))
                amount = min(left, room[chain[-1]], *(flow[p][s] for p, s in back))
                for p, s in zip(chain[::2], chain[1::2]):
                    flow[p][s] += amount
                    feeding[s].add(p)
                for p, s in back:
                    flow[p][s] -= amount
                    if not flow[p][s]:
                        feeding[s].discard(p)
                room[chain[-1]] -= amount
                left -= amount
    return flow


def last_tickets(sized: DataFrame, rests: dict[Pattern, int]) -> dict[Pattern, tuple[int, int]]:
    """Per pattern the ticket to stop before, and the words then missing from ``rests``.

    Tickets are looked at digit by digit. The sums per digit, of which there is a
    bounded number, show where the rest is reached; only that digit's rows go on.
    """
    spark, rows = sized.sparkSession, sized
    found = {pattern: (0, rest) for pattern, rest in rests.items()}
    for digit in reversed(range(DIGITS)):
        wanted = spark.createDataFrame([(list(p), rest) for p, (_, rest) in found.items()], "pattern array<string>, rest long")
        head = F.shiftright("ticket", digit * DIGIT_BITS).alias("head")
        sums = rows.groupBy("pattern", head).agg(F.sum("size").alias("own"))
        upto = F.sum("own").over(Window.partitionBy("pattern").orderBy("head"))
        reached = sums.withColumn("upto", upto).join(F.broadcast(wanted), "pattern").where("upto > rest")
        first = reached.groupBy("pattern").agg(F.min(F.struct("head", F.expr("rest - upto + own").alias("rest"))).alias("first"))
        found = {tuple(r["pattern"]): (r["first"]["head"], r["first"]["rest"]) for r in first.collect()}
        if digit:
            heads = spark.createDataFrame([(list(p), head) for p, (head, _) in found.items()], "pattern array<string>, first long")
            rows = written(rows.join(F.broadcast(heads), "pattern").where(head == F.col("first")).drop("first"), "ticket-digit")
    return found


def copies_taken() -> Column:
    """A document's copies by the :data:`PLAN` of its pattern."""
    return F.col("copies") + (F.col("ticket") < F.col("stop")).cast("long") + F.size(F.filter("closing", lambda t: t == F.col("ticket")))


def closing_tickets(sized: DataFrame, whole: dict[Pattern, int], stops: dict[Pattern, tuple[int, int]]) -> dict[Pattern, list[int]]:
    """Documents of which one more copy makes up for the missing words; ``whole`` has the copies that all have.

    Each round takes the largest document that a pattern still has room for, if
    possible one with fewer copies so far, and at last one that is a little too
    large. Among many documents the first one fits exactly; few need some more.
    """
    used: dict[Pattern, list[int]] = {pattern: [] for pattern in stops}
    missing = {pattern: left for pattern, (_, left) in stops.items() if left}
    while missing:
        rows = [(list(p), whole[p], stops[p][0], used[p], left) for p, left in missing.items()]
        wanted = sized.sparkSession.createDataFrame(rows, f"{PLAN}, missing long")
        off = F.abs(F.col("size") - F.col("missing"))
        nearest = sized.join(F.broadcast(wanted), "pattern").where((copies_taken() < COPIES) & (off < F.col("missing")))
        best = F.min(F.struct((F.col("size") > F.col("missing")).alias("over"), off.alias("off"), copies_taken().alias("copies"), "ticket", "size")).alias("best")
        nearest = nearest.groupBy("pattern").agg(best).collect()
        found = {tuple(row["pattern"]): row["best"] for row in nearest}
        for names, best in found.items():
            used[names].append(best["ticket"])
        missing = {names: missing[names] - best["size"] for names, best in found.items() if missing[names] > best["size"]}
    return used


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """What a mix takes of ``docs`` (``doc_id``, ``text`` and the array ``sources``), and its plan.

    The first result has ``doc_id``, ``size``, ``sources`` and ``taken``, the words taken
    with their repeats; the second ``source``, ``source_size`` and ``target``.
    Without ``weights``, the sources in order weigh 5, 2, 1, 5 and so on.
    """
    spark = docs.sparkSession
    pattern = F.sort_array(F.array_distinct(F.transform(F.coalesce("sources", F.array().cast("array<string>")), named)))
    ticket = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - DIGITS * DIGIT_BITS)
    sized = docs.select("doc_id", word_count(F.col("text")).alias("size"), "sources", pattern.alias("pattern"), ticket.alias("ticket"))
    sized = written(sized, "sized-documents")
    sums = sized.groupBy("pattern").agg(F.sum("size").alias("size")).limit(MOST_PATTERNS + 1).collect()
    if len(sums) > MOST_PATTERNS:
        raise ValueError(f"documents belong to more than {MOST_PATTERNS} different sets of sources")

    sizes = {tuple(row["pattern"]): row["size"] for row in sums}
    by_source: dict[str, int] = {}
    for names, size in sizes.items():
        for name in names:
            by_source[name] = by_source.get(name, 0) + size
    order = sorted(by_source, key=lambda name: (not name, name))
    if weights is None:
        shares = dict(zip(order, cycle(DEFAULT_WEIGHTS)))
    else:
        shares = {"" if source is None else f"={source}": weight for source, weight in weights.items()}
    targets = source_targets(by_source, shares)
    flow = route(sizes, {name: round(target) for name, target in targets.items()})

    parts = {names: divmod(sum(flow[names].values()), size) for names, size in sizes.items() if size}
    rests = {names: rest for names, (_, rest) in parts.items() if rest}
    stops = last_tickets(sized, rests) if rests else {}
    whole = {names: copies for names, (copies, _) in parts.items()}
    closing = closing_tickets(sized, whole, stops)
    rows = [(list(names), copies, stops.get(names, (0,))[0], closing.get(names, [])) for names, copies in whole.items()]
    plan = spark.createDataFrame(rows, PLAN)
    taken = F.col("size") * copies_taken()
    mixed = sized.join(F.broadcast(plan), "pattern", "left")
    sources = [(name[1:] if name else None, by_source[name], targets[name]) for name in order]
    return (
        mixed.select("doc_id", "size", "sources", F.coalesce(taken, F.lit(0)).alias("taken")),
        spark.createDataFrame(sources, "source string, source_size long, target double"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix in which sources weigh 5, 2, 1 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    mixed, plan = mix_sources(docs.select("doc_id", "text", F.array("source").alias("sources")))
    same = F.get("sources", F.lit(0)).eqNullSafe(F.col("source"))
    return mixed.join(F.broadcast(plan), same).select("doc_id", "size", "source_size", "target", "taken")
