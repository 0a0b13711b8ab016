"""Training corpus pipeline: from raw documents to packed sequences.

Each stage takes the documents that the one before it kept. What a stage returns
is written as Parquet and read again, so a restart or a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.packing import pack_documents
from salesmart.llm.quality import keep_good
from salesmart.llm.simhash import keep_one_each
from salesmart.llm.tables import read_table
from salesmart.llm.toxicity import drop_toxic
from salesmart.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break no quality rule."""
    return keep_good(docs)


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic, by a tagger learned from the ``labels`` table."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    return keep_one_each(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the remaining documents with their place in a training sequence."""
    return pack_documents(docs)


STAGES = [("quality rules", quality_rules), ("toxicity", toxicity), ("near duplicates", near_dedup), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns what the last one made."""
    docs, out = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
