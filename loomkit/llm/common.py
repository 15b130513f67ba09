"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loomkit.context import fresh_folder

#: Entries that a worker remembers per function of a chunk, about 100 bytes each.
MEMO_ENTRIES = 400_000
#: Size of the batches in which rows go to Python workers. A batch exists several times at once, in the executor and in the worker.
BATCH_BYTES = "4m"


def bound_batches(spark: SparkSession) -> None:
    """Hands long texts and large sets to Python workers in batches of :data:`BATCH_BYTES`.

    The session keeps the setting, since most results are computed after an
    operator has returned. One that it has already is left as it is.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, BATCH_BYTES)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, computed once and kept as Parquet in the shared folder.

    Later readers neither repeat the work nor depend on the executors that did
    it, and the planner knows the size of what it reads.
    """
    bound_batches(df.sparkSession)
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class ChunkMemo(dict):
    """Results of a pure function of a text chunk, computed at the first lookup.

    Words follow a steep frequency curve, so a bounded memo answers most
    lookups. ``trim`` empties it once it has grown past its bound; frequent
    chunks return at once.
    """

    def __init__(self, function: Callable[[str], Any], entries: int = MEMO_ENTRIES):
        super().__init__()
        self.function = function
        self.entries = entries

    def __missing__(self, chunk: str) -> Any:
        value = self.function(chunk)
        if len(chunk) <= 64:
            self[chunk] = value
        return value

    def trim(self) -> None:
        if len(self) > self.entries:
            self.clear()


def in_runs(items: list, size: int) -> Iterator[list]:
    """``items`` cut into lists of at most ``size``."""
    for start in range(0, len(items), size):
        yield items[start : start + size]
