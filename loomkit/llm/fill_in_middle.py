"""Fill-in-the-middle training texts, made and undone by rotating blocks in place.

A text is cut twice between words into prefix, middle and suffix. Marks go in
front of the three segments, and neighbouring segments change places by three
reversals, so a text is rearranged in its own buffer. The same rotations,
applied backwards, restore it byte for byte. Where to cut, and whether to
rearrange at all, is drawn from a digest of the document's id: a rerun makes
the same texts.

Defined results: null and empty texts stay plain, as do texts that hold a mark;
a null id draws like an empty one; repeated rows are rearranged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.context import read_table

PREFIX, SUFFIX, MIDDLE = MARKS = b"<P>", b"<S>", b"<M>"
#: ``n`` is the number of words that a text can be cut between.
ARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def word_ends(data: bytes) -> np.ndarray:
    """Where each word ends, blanks before it included; blanks at the end count as a word."""
    codes = np.frombuffer(data, np.uint8)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    return np.append(np.flatnonzero(blank[1:] > blank[:-1]) + 1, [len(data)] if data else []).astype(int)


def rotate(buffer: bytearray, start: int, border: int, end: int) -> None:
    """The neighbours ``start:border`` and ``border:end`` change places: each is reversed, then both at once."""
    for a, b in ((start, border), (border, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def arrange(data: bytes, cut: int, other_cut: int, form: str) -> bytes:
    """``data`` with its segments in the order that ``form`` names: ``psm`` or ``spm``."""
    buffer = bytearray(data)
    for at, mark in ((other_cut, SUFFIX), (cut, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    middle = len(PREFIX) + cut
    suffix = len(PREFIX + MIDDLE) + other_cut
    rotate(buffer, middle, suffix, len(buffer))
    if form == "spm":
        rotate(buffer, 0, middle, middle + len(buffer) - suffix)
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that :func:`arrange` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    middle = buffer.index(MIDDLE)
    if form == "spm":
        rotate(buffer, 0, buffer.index(PREFIX), middle)
    suffix = buffer.index(SUFFIX)
    rotate(buffer, suffix, middle, len(buffer))
    for at, mark in ((suffix + len(buffer) - middle, SUFFIX), (suffix, MIDDLE), (0, PREFIX)):
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def characters(data: bytes) -> int:
    return len(data.decode("utf-8", "surrogatepass"))


def arranged_row(text: str | None, draws: str, percent: int, spm_percent: int) -> tuple:
    """The columns of :data:`ARRANGED` after ``doc_id``; ``draws`` is a hexadecimal digest."""
    data = (text or "").encode("utf-8", "surrogatepass")
    ends = word_ends(data)
    first, second, whether, which = (int(draws[i : i + 8], 16) for i in range(0, 32, 8))
    if not data or any(mark in data for mark in MARKS) or whether % 100 >= percent:
        return len(ends), "plain", None, None, text or ""
    form = "spm" if which % 100 < spm_percent else "psm"
    cuts = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
    a, b = (int(ends[cut - 1]) if cut else 0 for cut in cuts)
    output = arrange(data, a, b, form).decode("utf-8", "surrogatepass")
    return len(ends), form, characters(data[:a]), characters(data[a:b]), output


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Training texts of all ``docs``, see :data:`ARRANGED`.

    ``percent`` of the documents are rearranged, and ``spm_percent`` of these
    start with the suffix.
    """
    names = [column.split()[0] for column in ARRANGED.split(", ")]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            texts, draws = (batch.column(name).to_pylist() for name in ("text", "draws"))
            rows = [arranged_row(t, d, percent, spm_percent) for t, d in zip(texts, draws)]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return docs.select(F.col("doc_id").cast("long"), "text", draws.alias("draws")).mapInArrow(rearrange, ARRANGED)


def restored_text(output: str, form: str) -> Column:
    """The original text of rearranged ones."""

    @F.pandas_udf("string")
    def undo(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        texts = [restore(o.encode("utf-8", "surrogatepass"), f) for o, f in zip(outputs, forms)]
        return pd.Series([t.decode("utf-8", "surrogatepass") for t in texts], dtype="object")

    return undo(output, form)


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged, with digests of the result and of the text restored from it."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents"))
    return made.select(
        *[c for c in made.columns if c != "output"],
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored_text("output", "form").cast("binary"), 256).alias("restored_sha256"),
    )
