"""From raw documents to packed training sequences, stage by stage.

Each stage gets the documents that the one before it kept, written as Parquet
and read again, and hands on the same columns; the last one returns the
packing plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.bpe import tokenizer_path
from quarry.llm.common import read_table
from quarry.llm.jaccard_join import keep_one_of_each
from quarry.llm.packing import pack
from quarry.llm.passage_dedup import drop_repeated_passages
from quarry.llm.quality import keep_good
from quarry.llm.toxicity import drop_toxic
from quarry.session import staged


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
