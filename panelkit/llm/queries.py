"""The corpus operators applied to the tables of a data folder, with production parameters.

Every function takes the session and the folder that holds ``documents.parquet``, ``pages.parquet``,
``labels.parquet`` and ``benchmark.parquet``, works on whole tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import (
    decontamination,
    exact_dedup,
    licenses,
    line_dedup,
    packing,
    pseudonyms,
    search,
    sharding,
    simhash,
    toxicity,
    url_filter,
    warc,
)
from panelkit.llm.url_filter import Rule

SHINGLE_WORDS = 3
SEQUENCE_WORDS = 2048
SHARDS = 24
TOXIC_SCORE = 0.5
URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
#: Session setting with the secret key of the pseudonyms; the default is for trying things out only.
PSEUDONYM_KEY = "spark.panelkit.pseudonym.key"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def is_held_out():
    """Whether a document serves to measure the toxicity model instead of fitting it."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.FactorizationMachine:
    """Model fitted on the labels of documents that are not held out."""
    return toxicity.train(docs, labels.where(~is_held_out()))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and prediction of every document, and whether its label was kept from the model."""
    docs = table(spark, root, "documents")
    model = toxicity_model(docs, table(spark, root, "labels"))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), toxicity.toxicity(model, F.col("text"), docs).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(table(spark, root, "documents"), SHINGLE_WORDS)
    fingerprint = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return found.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in documents with their coverage and place."""
    return licenses.scan_licenses(table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives that can be read record by record, and list their records."""
    return warc.archive_pages(table(spark, root, "pages"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by host and path rules and by the decisions on its aliases."""
    return url_filter.judge_pages(table(spark, root, "pages"), URL_RULES)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that occur in documents, with their places and number of edits."""
    return decontamination.find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with card and phone numbers, network addresses and dates under pseudonyms."""
    key = spark.conf.get(PSEUDONYM_KEY, "for trials only")
    return pseudonyms.pseudonymize(table(spark, root, "documents"), key)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Training sequences that hold no two documents with equal text and few of one source."""
    text = F.col("text")
    return packing.pack(
        docs, SEQUENCE_WORDS, packing.word_count(text), F.col("source"), F.xxhash64(exact_dedup.normalized(text))
    )


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in training sequences."""
    return pack_documents(table(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which one of its equal texts stays, and how many there are."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents"))


def shard_layout(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, for files that can be skipped by language, source or size."""
    placed = sharding.document_shards(table(spark, root, "documents"), SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines each document loses because others share them, and the digest of the text that stays."""
    cleaned = line_dedup.drop_repeated_lines(table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.best_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
