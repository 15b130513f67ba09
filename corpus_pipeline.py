"""From raw documents to training sequences.

Junk and toxic documents go, one of each group of near copies stays, repeated
passages are cut, and what is left is packed. ``run`` writes every stage to the
shared folder, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomkit.context import read_table
from loomkit.llm.common import written
from loomkit.llm.near_dup import drop_near_duplicates
from loomkit.llm.packing import pack_stage
from loomkit.llm.quality import keep_good_documents
from loomkit.llm.repeats import drop_repeats
from loomkit.llm.toxicity import drop_toxic_documents

#: Each function takes the session, the documents so far and the folder of the tables.
STAGES = [
    ("quality rules", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeats),
    ("packing", pack_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequences made of a folder's documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
