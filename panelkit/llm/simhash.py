"""Near duplicates by SimHash: fingerprints a few bits apart name one group of documents.

A fingerprint has 64 bits, cut into segments of three. The numbers of set bits per segment form a
vector, and two fingerprints are never fewer bits apart than their vectors are under Manhattan
distance. A range join on the grid of these vectors finds the fingerprints that may have a
partner; an exact check of the bits follows for those alone. No step lists the pairs of a group.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from panelkit.llm.components import connected_components
from panelkit.llm.storage import WorkFolder

BITS = 64
SEGMENT_BITS = 3  # the last segment has the one bit that is left
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """SimHash of a whole text as a signed 64-bit number.

    Words are split at ASCII white space after lower-casing A-Z. A bit is set when more than half
    of the hashed shingles have it set; repeated shingles count each time. A text with fewer words
    than a shingle is one shingle, a text without words (or null) gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[:-1])]
    ends = ends[shingle_words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        stop = at + SHINGLES_AT_ONCE
        hashes = np.array(
            [digest(joined[a:b], seed) for a, b in zip(starts[at:stop], ends[at:stop])],
            dtype="<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    majority = np.packbits(2 * ones > len(ends), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """SimHash of each text as a long column."""

    @F.pandas_udf(LongType())
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def _bit(place: int) -> int:
    """A long with one bit set."""
    return 1 << place if place < BITS - 1 else -(1 << place)


def _segment_counts(bits: Column) -> Column:
    """Set bits of each segment, written into the segment's own bits of a long."""
    last_of_segment = F.lit(sum(map(_bit, range(0, BITS, SEGMENT_BITS))))
    places = (F.shiftrightunsigned(bits, i).bitwiseAND(last_of_segment) for i in range(SEGMENT_BITS))
    return reduce(operator.add, places)


def _cells_around(counts: Column) -> Column:
    """Grid cells within Manhattan distance 1 of a vector of segment counts.

    Two vectors at distance 2 or less always share such a cell: the one half-way between them.
    """
    cells = [counts]
    for at in range(0, BITS, SEGMENT_BITS):
        size = min(SEGMENT_BITS, BITS - at)
        here = F.shiftrightunsigned(counts, at).bitwiseAND(F.lit((1 << size) - 1))
        step = F.lit(_bit(at))
        cells += [F.when(here < size, counts + step), F.when(here > 0, counts - step)]
    return F.array_compact(F.array(*cells))


def _one_bit_around(bits: Column) -> Column:
    """A fingerprint and the 64 others that differ from it in one bit."""
    return F.array(bits, *(bits.bitwiseXOR(F.lit(_bit(i))) for i in range(BITS)))


def links(distinct_bits: DataFrame) -> DataFrame:
    """Links that join all fingerprints (column ``bits``) differing in at most two bits.

    Fingerprints that share a grid cell with another one are checked exactly: two differ in at most
    two bits just when one fingerprint lies within one bit of both. At most 65 lie around any such
    middle, so the groups stay small, and linking each group to its least member loses nothing.
    """
    tasks = int(distinct_bits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = distinct_bits.repartition(tasks)  # each small row turns into dozens
    near = spread.select("bits", F.explode(_cells_around(_segment_counts(F.col("bits")))).alias("cell"))
    shared = near.groupBy("cell").count().where("count > 1").select("cell")
    candidates = near.join(shared, "cell", "left_semi").select("bits").distinct()
    middles = candidates.select("bits", F.explode(_one_bit_around(F.col("bits"))).alias("middle"))
    groups = middles.groupBy("middle").agg(F.collect_set("bits").alias("members")).where(F.size("members") > 1)
    return groups.select(F.explode("members").alias("bits"), F.array_min("members").alias("least")).where(
        "bits > least"
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``bits`` (fingerprint) and ``component_id``.

    Documents whose fingerprints differ in two bits or fewer are linked; ``component_id`` is the
    smallest id reachable over such links, the document's own included. Null and blank texts all
    have fingerprint 0 and so form one group. Repeated rows each keep a row. A null id is never the
    smallest one; a group with no other id has a null ``component_id``.
    """
    work = WorkFolder(docs.sparkSession, "simhash")
    marked = work.keep(
        docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("bits"))
    )
    least = work.keep(marked.groupBy("bits").agg(F.min("id").alias("least_id")))
    roots = work.keep(connected_components(links(least.select("bits")), work))
    rooted = least.join(roots.toDF("bits", "root"), "bits", "left").select(
        "bits", "least_id", F.coalesce("root", "bits").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    by_bits = work.keep(rooted.join(groups, "root").select("bits", "component_id"))
    return marked.join(by_bits, "bits").select(F.col("id").alias(id_col), "bits", "component_id")


def keep_one_of_each_group(
    docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of each group of near duplicates, all columns unchanged.

    The row with the smallest id stays; one with a null id only where its group has no other. Rows
    are told apart by a key of their own, so no row goes because another one has the same id.
    """
    work = WorkFolder(docs.sparkSession, "near-copies")
    stored = work.keep(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    doc_id = F.col("doc")[id_col]
    key = F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"), "row").alias("key")
    marked = near_duplicates(stored.select(key, F.col("doc")[text_col].alias("text")), shingle_words, "key", "text")
    dropped = marked.where(F.col("key.row") != F.col("component_id.row")).select("key.row")
    return stored.join(dropped, "row", "left_anti").select("doc.*")
