"""From raw documents to packed training sequences.

Each stage takes all documents that the stage before it kept. Its output is written as Parquet and read
again, so a failure later on costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import decontamination, exact_dedup, queries, simhash
from panelkit.llm.storage import WorkFolder
from panelkit.llm.toxicity import toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model scores below the limit."""
    model = queries.toxicity_model(docs, queries.table(spark, root, "labels"))
    return docs.where(toxicity(model, F.col("text"), docs) < queries.TOXIC_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs, queries.SHINGLE_WORDS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, queries.table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place of every remaining document in training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity filter", drop_toxic),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; returns the table of packed sequences."""
    work = WorkFolder(spark, "corpus-pipeline")
    docs = queries.table(spark, root, "documents")
    for _, stage in STAGES:
        kept = work.keep(stage(spark, docs, root))
        work.drop(docs)
        docs = kept
    return docs
