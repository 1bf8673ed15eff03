"""Ranks documents by the terms they share with each of many queries, exactly.

The postings of each share of documents are kept as one list per term, sorted by how much the term adds to
a document's score. A query reads its lists from the top, a stretch of each at a time. What has been read
gives every document a lower bound, and what comes next in the unread lists an upper bound. Reading goes
on until no other document can reach the best ones or tie with them, and their scores are final. The best
documents found so far carry over to the next share, so later shares can mostly stop early.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from panelkit.llm.storage import WorkFolder

QUERIES_AT_ONCE = 2000
SHARE_POSTINGS = 1 << 21
FIRST_STRETCH = 256
#: Share of a document's length in the normalisation of term counts, in percent.
LENGTH_PERCENT = 90
#: ASCII letters in lower case, digits and all bytes of other characters belong to terms; the rest separates them.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """All terms of a text in order: runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def term_weight(documents: int, holders: int) -> int:
    """Weight of a term that ``holders`` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and which of the queries' terms it holds how often."""
    sent = docs.sparkSession.sparkContext.broadcast(numbers)
    schema = StructType(
        [
            docs.schema["id"],
            StructField("length", LongType()),
            StructField("terms", ArrayType(IntegerType())),
            StructField("counts", ArrayType(LongType())),
        ]
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column(1):
                found = Counter(terms_of(text.as_py()))
                shared = sorted(found.keys() & known.keys())
                lengths.append(found.total())
                terms.append([known[term] for term in shared])
                counts.append([found[term] for term in shared])
            columns = [pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return docs.mapInArrow(count, schema)


class ImpactLists:
    """Postings of some documents as one list per term, the largest gains first."""

    def __init__(self, terms: np.ndarray, documents: np.ndarray, gains: np.ndarray, size: int):
        order = np.lexsort((-gains, terms))
        self.documents, self.gains, self.size = documents[order], gains[order], size
        found, starts = np.unique(terms[order], return_index=True)
        self.lists = dict(zip(found.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(terms)])))

    def best(self, terms: Iterable[int], top: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the best ``top``, ties included, with their final scores.

        Documents below ``floor`` may be left out.
        """
        lists = [self.lists[term] for term in terms if term in self.lists]
        at = np.array([start for start, _ in lists], dtype=np.int64)
        ends = np.array([end for _, end in lists], dtype=np.int64)
        lower = np.zeros(self.size, dtype=np.int64)
        seen = np.zeros((len(lists), self.size), dtype=bool)
        stretch = FIRST_STRETCH
        while True:
            for i, (start, end) in enumerate(zip(at, np.minimum(at + stretch, ends))):
                read = self.documents[start:end]
                lower[read] += self.gains[start:end]
                seen[i, read] = True
                at[i] = end
            stretch *= 4
            coming = np.where(at < ends, self.gains[np.minimum(at, len(self.gains) - 1)], 0)
            limit = max(1, floor)
            if self.size >= top:
                limit = max(limit, int(np.partition(lower, -top)[-top]))
            if coming.sum() >= limit:
                continue  # a document not seen at all could still be among the best
            rivals = np.flatnonzero(lower + coming.sum() >= limit)
            open_gains = coming @ ~seen[:, rivals]
            reachable = lower[rivals] + open_gains >= limit
            if not open_gains[reachable].any():
                return rivals[reachable], lower[rivals[reachable]]


def _best_documents(postings: DataFrame, queries: list[list[int]], weights: list[int], length: int, documents: int, top: int) -> DataFrame:
    """The best documents of each task for every query, by number of the query."""
    sent = postings.sparkSession.sparkContext.broadcast((queries, np.array(weights, dtype=np.int64)))
    schema = StructType([StructField("query", IntegerType()), postings.schema["id"], StructField("score", LongType())])

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch) + len(batch.column("terms").flatten())
            if size >= SHARE_POSTINGS:
                yield pa.Table.from_batches(held)
                held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def impact_lists(share: pa.Table, weights: np.ndarray) -> ImpactLists:
        share = share.combine_chunks()
        lists = share.column("terms").combine_chunks()
        terms = lists.flatten().to_numpy()
        owners = lists.value_parent_indices().to_numpy()
        counts = share.column("counts").combine_chunks().flatten().to_numpy()
        lengths = share.column("length").to_numpy()
        normal = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * documents // length
        gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * normal[owners]))
        useful = gains > 0
        return ImpactLists(terms[useful], owners[useful], gains[useful], len(share))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = sent.value
        best: list[list[tuple]] = [[] for _ in queries]
        kind = None
        for share in shares(batches):
            ids = share.column("id")
            kind, lists = ids.type, impact_lists(share, weights)
            for number, terms in enumerate(queries):
                if not any(term in lists.lists for term in terms):
                    continue
                floor = -best[number][-1][0] if len(best[number]) == top else 0
                found, scores = lists.best(terms, top, floor)
                new = [(-score, id is None, id) for score, id in zip(scores.tolist(), ids.take(pa.array(found)).to_pylist())]
                best[number] = sorted(best[number] + new, key=lambda row: row[:2] + row[2:] * (not row[1]))[:top]
        if kind is not None:
            rows = [(number, id, -score) for number, found in enumerate(best) for score, _, id in found]
            numbers, ids, scores = zip(*rows) if rows else ((), (), ())
            columns = [pa.array(numbers, pa.int32()), pa.array(ids, kind), pa.array(scores, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return postings.mapInArrow(search, schema)


def _search(docs: DataFrame, block: list[tuple], item_type: StructField, top: int, work: WorkFolder) -> DataFrame:
    """The best documents for one block of queries."""
    words = [set(terms_of("\n".join(texts))) for _, texts in block]
    numbers = {term: number for number, term in enumerate(sorted(set().union(*words)))}
    postings = work.keep(_postings(docs, numbers))
    size = postings.agg(F.count(F.when(F.col("length") > 0, 1)).alias("documents"), F.sum("length").alias("length")).first()
    holders = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [term_weight(size["documents"], holders.get(number, 0)) for number in range(len(numbers))]
    queries = [sorted(numbers[term] for term in terms) for terms in words]
    found = _best_documents(postings.where("length > 0"), queries, weights, size["length"], size["documents"], top)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = StructType([StructField("query", IntegerType()), item_type])
    items = docs.sparkSession.createDataFrame([(number, item) for number, (item, _) in enumerate(block)], names)
    return work.keep(ranked.join(items, "query").select(item_type.name, "rank", "id", "score"))


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    queries_at_once: int = QUERIES_AT_ONCE,
) -> DataFrame:
    """The ``top`` documents for each item: item id, ``rank`` from 1, document id and ``score``.

    A score sums, over the different terms of the item, the term's weight times its saturated count in the
    document, relative to the document's length. Documents without a shared term do not appear. Equal scores
    are ordered by document id, a null one last. Rows of ``items`` with one id are one item with all their terms;
    null and blank texts find nothing. Repeated documents each take a place.

    Items are read in blocks of ``queries_at_once``, which bounds what driver and executors hold of them.
    """
    work = WorkFolder(docs.sparkSession, "search")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    grouped = items.groupBy(F.col(item_col).alias("item")).agg(F.collect_set(item_text_col).alias("texts"))
    rows = iter(grouped.toLocalIterator())
    found = []
    while block := [(row["item"], row["texts"]) for row in islice(rows, queries_at_once)]:
        found.append(_search(texts, block, grouped.schema["item"], top, work))
    if not found:
        nothing = texts.limit(0).select("id").join(grouped.select("item"), F.lit(False))
        found = [nothing.select("item", F.lit(0).alias("rank"), "id", F.lit(0).cast("long").alias("score"))]
    return reduce(DataFrame.union, found).toDF(item_col, "rank", id_col, "score")
