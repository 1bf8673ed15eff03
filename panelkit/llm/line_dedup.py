"""Drops lines that many documents share, such as menus, footers and notices, from all documents but one.

Most lines occur once and should cost no shuffle. Two Bloom filters find the others: one holds the lines
seen in some document, the other those seen again. Each task fills filters over its own documents,
and combining two of them moves to the second filter what both have in the first. Only lines in the
second filter are shuffled, counted exactly, and matched with the document that keeps them. The
filters grow with the number of lines. Where one pair would outgrow an executor, the lines are dealt
out by hash to several pairs, which are used one after the other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from panelkit.llm.seen_filters import BITS_PER_KEY, SeenFilters, all_set, filter_bits
from panelkit.llm.storage import WorkFolder

MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3
DIGEST_BYTES = 16
MOST_BITS = 1 << 29  # 64 MB, held by every Python worker
CLEANED = "text string, n_lines long, n_dropped long"


def line_key(line: str, min_characters: int) -> bytes | None:
    """Digest of a line without surrounding ASCII white space and with A-Z in lower case; None if it is short."""
    key = line.encode("utf-8", "replace").strip().lower()
    if len(key) < min_characters or (len(key) < 4 * min_characters and len(key.decode()) < min_characters):
        return None
    return hashlib.sha256(key).digest()[:DIGEST_BYTES]


def line_keys(text: Column, min_characters: int) -> Column:
    """The different keys of each text's long lines."""

    @F.pandas_udf(ArrayType(BinaryType()))
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [{line_key(line, min_characters) for line in (text or "").split("\n")} - {None} for text in texts]
            yield pd.Series([list(one) for one in found], dtype=object)

    return keys(text)


def suspected_repeats(keys: DataFrame, most_bits: int) -> Iterator[DataFrame]:
    """Rows (``id``, ``key``) of all lines that more than one document may have, in one table per part.

    ``keys`` is the stored table of all documents' keys (``id`` and an array ``keys``). The test only ever
    leaves out lines of a single document. Each part reads the table once with filters of its own.
    """
    lines = keys.agg(F.sum(F.size("keys"))).first()[0] or 0
    parts = max(1, math.ceil(lines * BITS_PER_KEY / most_bits))
    for part in range(parts):
        filters = SeenFilters(filter_bits(lines // parts, most_bits), parts, part)
        again = keys.sparkSession.sparkContext.broadcast(filters.of_repeats(keys.select("keys")))

        def repeats(batches: Iterator[pa.RecordBatch], filters=filters, again=again) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, column = batch.columns
                flat = column.flatten()
                mine, places = filters.places(flat.to_pylist())
                hits = pa.array(mine[all_set(again.value, places)])
                yield pa.RecordBatch.from_arrays(
                    [ids.take(column.value_parent_indices().take(hits)), flat.take(hits)], names=["id", "key"]
                )

        schema = StructType([keys.schema["id"], StructField("key", BinaryType())])
        yield keys.mapInArrow(repeats, schema)


def _without(text: Column, dropped: Column, min_characters: int) -> Column:
    """The text without the lines whose keys are in ``dropped``, and how many lines it had and lost."""

    @F.pandas_udf(CLEANED)
    def clean(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, drops in batches:
            rows = []
            for text, keys in zip(texts, drops):
                lines = (text or "").split("\n")
                gone = set() if keys is None else set(keys)
                kept = [line for line in lines if line_key(line, min_characters) not in gone] if gone else lines
                rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
            yield pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return clean(text, dropped)


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
    most_bits: int = MOST_BITS,
) -> DataFrame:
    """One row per document: its id, the ``text`` that stays, ``n_lines`` before and ``n_dropped``.

    Lines end at line feeds and are equal when they agree without surrounding ASCII white space and
    with A-Z in lower case. A line of at least ``min_characters`` found in at least ``min_documents``
    documents stays only in the one with the greatest id, there in every place. A null text is
    one empty line. Rows with the same id count as one document, a null id being the least.
    """
    work = WorkFolder(docs.sparkSession, "line-dedup")
    keys = work.keep(docs.select(F.col(id_col).alias("id"), line_keys(F.col(text_col), min_characters).alias("keys")))
    parts = [work.keep(part.distinct()) for part in suspected_repeats(keys, most_bits)]
    suspects = reduce(DataFrame.union, parts)
    # Stored, so that both sides of the join are plain shuffles and Spark can split a frequent line.
    shared = work.keep(
        suspects.groupBy("key")
        .agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("key", "keeper")
    )
    losses = suspects.join(shared, "key").where(~F.col("id").eqNullSafe(F.col("keeper")))
    drops = work.keep(losses.groupBy("id").agg(F.collect_list("key").alias("dropped")))
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    joined = texts.join(drops, texts["doc"].eqNullSafe(drops["id"]), "left")
    cleaned = joined.select("doc", _without(F.col("text"), F.col("dropped"), min_characters).alias("cleaned"))
    return cleaned.select(F.col("doc").alias(id_col), "cleaned.*")
