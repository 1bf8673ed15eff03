"""Exact duplicates of whole texts, with a Bloom filter that keeps unique texts out of the shuffle.

The first pass fills Bloom filters where the rows are and combines them into one of hashes seen more than
once. The second pass checks each row against it: a row that is not in it has no copy and passes
straight through, and only the rest is grouped. The filter grows with the number of rows. Beyond its
largest size more rows without a copy get grouped as well; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from panelkit.llm.seen_filters import SeenFilters, all_set, filter_bits
from panelkit.llm.storage import WorkFolder

FILTER_BITS = 1 << 31  # the largest filter: 256 MB for about 270 million rows


def normalized(text: Column) -> Column:
    """The text with every run of ASCII white space turned into one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_hash(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, as lower-case hex."""
    return F.sha2(normalized(text), 256)


def repeated_key_test(keys: DataFrame, most_bits: int = FILTER_BITS):
    """First pass over a one-column table: a function that tells which keys may occur twice.

    Keys are digests in hex. The returned function takes the key column and gives a boolean column, which is
    false only for keys that occur once. The filter behind it grows with the table up to ``most_bits``.
    """

    def start(key: Column) -> Column:
        return F.unhex(F.substring(key, 1, 32))

    filters = SeenFilters(filter_bits(keys.count(), most_bits), 1, 0)
    again = keys.sparkSession.sparkContext.broadcast(filters.of_repeats(keys.select(F.array(start(keys[0])))))

    @F.pandas_udf(BooleanType())
    def may_repeat(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(all_set(again.value, filters.places(list(batch))[1]))

    return lambda key: may_repeat(start(key))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_bits: int = FILTER_BITS,
) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after white space is normalised; a null text equals
    an empty one. Of equal texts the row with the smallest id stays, a null id coming last. Where
    several rows share that id, exactly one of them has ``kept`` true.
    """
    work = WorkFolder(docs.sparkSession, "exact-dedup")
    hashed = work.keep(
        docs.select(
            F.col(id_col).alias("id"),
            text_hash(F.col(text_col)).alias("sha"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    may_repeat = repeated_key_test(hashed.select("sha"), most_bits)
    marked = hashed.withColumn("repeated", may_repeat(F.col("sha")))
    unique = marked.where(~F.col("repeated")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha"
    )
    repeated = marked.where("repeated").select("id", "sha", "row")
    # Stored, so that both sides of the join are plain shuffles and Spark can split a large group.
    groups = work.keep(
        repeated.groupBy("sha").agg(
            F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"),
            F.count("*").alias("group_size"),
        )
    )
    grouped = repeated.join(groups, "sha").select(
        "id", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "sha"
    )
    return unique.union(grouped).toDF(id_col, "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_bits: int = FILTER_BITS,
) -> DataFrame:
    """The documents with one row of each group of equal texts, columns unchanged.

    The row with the smallest id stays, a null id coming last; among rows that share it, the one
    whose other columns come first. Columns must be orderable (no maps). Rows whose text
    is certainly unique do not take part in the shuffle.
    """
    work = WorkFolder(docs.sparkSession, "drop-copies")
    key = text_hash(F.col(text_col))
    may_repeat = repeated_key_test(work.keep(docs.select(key.alias("sha"))), most_bits)
    names = [f"c{i}" for i in range(len(docs.columns))]
    marked = docs.toDF(*names)
    text, doc_id = names[docs.columns.index(text_col)], names[docs.columns.index(id_col)]
    marked = marked.withColumn("sha", text_hash(F.col(text))).withColumn("repeated", may_repeat(F.col("sha")))
    first = F.min(F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), *names))
    stays = marked.where("repeated").groupBy("sha").agg(first.alias("first"))
    return (
        marked.where(~F.col("repeated"))
        .select(*names)
        .union(stays.select(*(F.col(f"first.{name}") for name in names)))
        .toDF(*docs.columns)
    )
