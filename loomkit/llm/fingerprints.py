"""Document fingerprints that tell how much two versions differ, in DataFrame functions only.

A text is the set of its paragraphs (lines, cut at sentence ends; long ones are
cut again behind words that their own hash selects, so an edit changes only the
pieces around it). Each paragraph's digest goes into three cells of a table, an invertible Bloom lookup
table: a cell counts its digests and holds the exclusive-or of them and of
their check hashes. Subtracting the tables of two versions cancels all they
share. Cells left with a single digest then give it away; taking it out of its
other cells frees the next, until the table is empty and all differing digests
are known. A fingerprint is the smallest table, written as text, so the distance of
two stored fingerprints follows from them alone (:func:`fingerprint_differences`).
Pairs whose tables stay full are retried with far larger ones, so one retry is nearly always enough.

Cells are rows. All cells of a document lie in one partition, so the rounds of
an attempt need one shuffle in all. Defined results: null and empty texts have
no paragraphs and equal each other; repeated paragraphs count once; equal texts
have equal fingerprints; rows with the same ``doc_id``, or none, are compared each
on its own and all returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.llm.common import written

PARAGRAPH_END = r"\n|(?<=[.!?]) "
#: Paragraphs of more characters are cut behind one word in ``CUT_EVERY``, on average.
LONG_PARAGRAPH, CUT_EVERY = 300, 8
#: A table has three parts, and a digest one cell in each.
PARTS = 3
#: Cells in each part of a fingerprint, and how much larger the next table is. Only
#: filled cells are rows, so a large table costs no more than its digests do.
CELLS, GROWTH = 32, 256
#: The part looked at in each round. Tables that are large enough need no more.
ROUNDS = (0, 1, 2, 0, 1, 2)
#: The number of a row that counts recovered digests instead of being a cell.
RECOVERED = -1


def short_pieces(paragraph: Column) -> Column:
    """A paragraph cut behind each word whose hash says so."""
    end = lambda word: F.when(F.pmod(F.xxhash64(word), F.lit(CUT_EVERY)) == 0, "\n").otherwise(" ")
    return F.split(F.array_join(F.transform(F.split(paragraph, " "), lambda word: F.concat(word, end(word))), ""), "\n")


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs, blank ones left out."""
    paragraphs = F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END)
    pieces = F.flatten(F.transform(paragraphs, lambda p: F.when(F.length(p) > LONG_PARAGRAPH, short_pieces(p)).otherwise(F.array(p))))
    return F.array_distinct(F.transform(F.filter(pieces, lambda p: F.length(F.trim(p)) > 0), lambda p: F.xxhash64(p)))


def cell_of(key: Column, part: int, cells: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(part)), F.lit(cells)) + part * cells


def cell_row(number: Column, n: Column, key: Column, check: Column) -> Column:
    return F.struct(number.cast("long").alias("cell"), n.cast("long").alias("n"), key.alias("key"), check.alias("check"))


def added(rows: DataFrame, ids: list[str]) -> DataFrame:
    """Sums of the cells in ``rows.row`` that have the same number; empty ones go."""
    sums = rows.groupBy(*ids, F.col("row.cell").alias("cell")).agg(
        F.sum("row.n").alias("n"), F.bit_xor("row.key").alias("key"), F.bit_xor("row.check").alias("check")
    )
    return sums.where((F.col("n") != 0) | (F.col("key") != 0))


def table(digests: DataFrame, ids: list[str], cells: int) -> DataFrame:
    """The cells of the tables over ``digests`` (``key``, and ``n`` = 1 to add or -1 to subtract it)."""
    key, n = F.col("key"), F.col("n")
    places = F.array(*[cell_row(cell_of(key, part, cells), n, key, F.xxhash64(key)) for part in range(PARTS)])
    return added(digests.select(*ids, F.explode(places).alias("row")), ids)


def take_out(found: DataFrame, ids: list[str], cells: int, part: int) -> DataFrame:
    """One round: digests alone in a cell of ``part`` leave the table. No digest has two cells there."""
    cell, n, key, check = (F.col(c) for c in ("cell", "n", "key", "check"))
    alone = cell.between(part * cells, (part + 1) * cells - 1) & (F.abs(n) == 1) & (check == F.xxhash64(key))
    nothing = F.lit(0).cast("long")
    elsewhere = [cell_row(cell_of(key, p, cells), -n, key, check) for p in range(PARTS) if p != part]
    rows = F.when(alone, F.array(cell_row(F.lit(RECOVERED), F.lit(1), nothing, nothing), *elsewhere)).otherwise(
        F.array(cell_row(cell, n, key, check))
    )
    return added(found.select(*ids, F.explode(rows).alias("row")), ids)


def signed(digests: str, n: int) -> Column:
    return F.transform(digests, lambda key: F.struct(key.alias("key"), F.lit(n).alias("n")))


def peeled(found: DataFrame, ids: list[str], cells: int) -> DataFrame:
    """``ids``, the number of ``differing`` digests taken out of each table, and of cells ``left`` in it."""
    for part in ROUNDS:
        found = take_out(found, ids, cells, part)
    return found.groupBy(*ids).agg(
        F.coalesce(F.sum(F.when(F.col("cell") == RECOVERED, F.col("n"))), F.lit(0)).alias("differing"),
        F.count_if(F.col("cell") != RECOVERED).alias("left"),
    )


def differences(pairs: DataFrame, ids: list[str]) -> DataFrame:
    """``ids`` and ``differing``, the number of digests in only one of ``one`` and ``other``.

    ``ids`` name a row of ``pairs``; the first of them deals the rows out. Rows
    without a difference are left out. The first tables are the fingerprints'.
    """
    # dealt out before a join, the digests are shuffled once per attempt
    dealt = pairs.repartition(ids[0])
    done, cells, rest = None, CELLS, dealt
    while True:
        once = rest.dropDuplicates(ids)
        entries = once.select(*ids, F.explode(F.concat(signed("one", 1), signed("other", -1))).alias("entry"))
        result = written(peeled(table(entries.select(*ids, "entry.*"), ids, cells), ids, cells), "differences")
        whole = result.where("left = 0").drop("left")
        done = whole if done is None else done.union(whole)
        failed = result.where("left > 0")
        if failed.isEmpty():
            return done
        cells *= GROWTH
        # a join by all ids would deal the digests out anew
        unsolved = failed.groupBy(ids[0]).agg(F.collect_set(F.struct(*ids[1:])).alias("unsolved"))
        rest = dealt.join(unsolved, ids[0]).where(F.array_contains("unsolved", F.struct(*ids[1:]))).drop("unsolved")


def listed_cells(fingerprint: str, sign: int) -> Column:
    """The cells written in a fingerprint; ``sign`` -1 takes them off another one's."""
    cells = F.filter(F.split(fingerprint, " "), lambda cell: cell != "")
    number = lambda cell, at: F.split(cell, ":")[at].cast("long")
    return F.transform(cells, lambda c: cell_row(number(c, 0), number(c, 1) * sign, number(c, 2), number(c, 3)))


def fingerprint_differences(pairs: DataFrame, ids: list[str]) -> DataFrame:
    """``ids`` and ``differing``, the number of paragraphs in only one of two texts, from their stored fingerprints.

    ``one`` and ``other`` are the fingerprints; ``ids`` name a row of ``pairs``.
    ``differing`` is null if the texts differ in more than the tables can tell.
    Rows with equal fingerprints are left out.
    """
    cells = F.explode(F.concat(listed_cells("one", 1), listed_cells("other", -1)))
    found = peeled(added(pairs.repartition(ids[0]).select(*ids, cells.alias("row")), ids), ids, CELLS)
    return found.select(*ids, F.when(F.col("left") == 0, F.col("differing")).alias("differing"))


def likeness(one: str, other: str, differing: str) -> Column:
    """Shared paragraphs of all paragraphs, from 0 to 1; ``one`` and ``other`` are their numbers."""
    both, differ = F.col(one) + F.col(other), F.coalesce(differing, F.lit(0))
    return F.when(both == 0, 1.0).otherwise((both - differ) / (both + differ))


def fingerprints(sets: DataFrame, ids: list[str]) -> DataFrame:
    """``ids`` and the ``fingerprint`` of each digest set: a small table, written as text.

    Rows whose set is empty are left out.
    """
    entries = sets.repartition(ids[0]).select(*ids, F.explode("digests").alias("key"), F.lit(1).alias("n")).distinct()
    text = F.concat_ws(":", "cell", "n", "key", "check")
    cells = table(entries, ids, CELLS).groupBy(*ids).agg(F.sort_array(F.collect_list(text)).alias("cells"))
    return cells.select(*ids, F.array_join("cells", " ").alias("fingerprint"))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of texts and of edited texts, and how alike they and neighbouring texts are.

    ``versions`` has ``doc_id`` and the digest sets ``own``, ``edited`` and
    ``next``; its other columns are kept. It is read several times.
    """
    columns = versions.columns
    # a struct equals another one also where both hold a null
    versions = versions.withColumn("row_key", F.struct("doc_id", F.xxhash64("own", "edited", "next").alias("sets")))
    # its fields may be null, as those of tables read back; joins would else cast it and shuffle once more
    versions = versions.withColumn("row_key", F.col("row_key").cast(versions.schema["row_key"].dataType.simpleString()))
    both = F.array(F.struct(F.lit(0).alias("version"), F.col("own").alias("digests")), F.struct(F.lit(1).alias("version"), F.col("edited").alias("digests")))
    marks = fingerprints(versions.select("row_key", F.explode(both).alias("v")).select("row_key", "v.*"), ["row_key", "version"])
    of = lambda column, key, value: F.coalesce(F.max(F.when(F.col(key) == value, F.col(column))), F.lit("") if column == "fingerprint" else F.lit(0))
    marks = marks.groupBy("row_key").agg(of("fingerprint", "version", 0).alias("fingerprint"), of("fingerprint", "version", 1).alias("edited_fingerprint"))

    others = F.array(F.struct(F.lit(0).alias("pair"), F.col("edited").alias("other")), F.struct(F.lit(1).alias("pair"), F.col("next").alias("other")))
    pairs = versions.select("row_key", F.col("own").alias("one"), F.explode(others).alias("p")).select("row_key", "one", "p.*")
    differ = differences(pairs, ["row_key", "pair"]).groupBy("row_key").agg(
        of("differing", "pair", 0).alias("from_edited"), of("differing", "pair", 1).alias("from_next")
    )
    # of the digest sets only the sizes are needed now. Fingerprints are joined last, so they stay where they were made
    sizes = versions.withColumns({c: F.size(c) for c in ("own", "edited", "next")})
    result = sizes.join(differ, "row_key", "left").join(marks, "row_key", "left")
    return result.select(
        *[c for c in columns if c not in ("own", "edited", "next")],
        F.coalesce("fingerprint", F.lit("")).alias("fingerprint"),
        F.coalesce("edited_fingerprint", F.lit("")).alias("edited_fingerprint"),
        likeness("own", "edited", "from_edited").alias("near_edited"),
        likeness("own", "next", "from_next").alias("near_next"),
    )
