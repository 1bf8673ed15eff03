"""Benchmark passages inside documents, found with the q-gram lemma and checked by alignment.

Texts are compared by their letters and digits alone, in lower case. If a passage of m characters
occurs with at most k edits, it and the text around the place share at least m - q + 1 - k * q pieces of q
characters, all near one diagonal. Shared pieces are counted in overlapping bands of diagonals;
bands that reach the bound are aligned, and those within k edits are reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.characters import character_of_byte, lowered

Q = 12
EDIT_SHARE = 0.05
BLOCK_BYTES = 16_000_000  # benchmark text searched for in one pass over the documents
FILTER_BITS = 22
PLACES_AT_ONCE = 1 << 21
_UNUSED = bytes(c for c in range(128) if not chr(c).isalnum())
_KEPT = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
HITS = "array<struct<item_id:bigint,start:int,end:int,edits:int>>"


def squeezed(text: str | None) -> bytes:
    """Letters and digits of a text in lower case, as UTF-8."""
    return lowered(text).translate(None, _UNUSED)


def piece_keys(data: bytes) -> np.ndarray:
    """A 64-bit key of each run of ``Q`` bytes."""
    if len(data) < Q:
        return np.empty(0, dtype=np.uint64)
    eight = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))  # at every byte
    keys = eight[: len(data) - Q + 1] * _MIX[0]
    keys ^= eight[Q - 8 :] * _MIX[1]
    return keys


def edit_budget(length: int) -> int:
    """Edits allowed in a passage: a share of its length that leaves the lemma a bound above zero."""
    return max(0, min(int(length * EDIT_SHARE), (length - Q) // Q))


def _pieces_needed(length: int) -> int:
    """Shared pieces that a passage within its budget has at least."""
    return length - Q + 1 - edit_budget(length) * Q


def _filter_slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - FILTER_BITS)).view(np.int64)


def align(passage: bytes, region: bytes, first: int, last: int, budget: int) -> tuple[int, int, int] | None:
    """Best place of a whole passage in a region: (edits, start, end), or None beyond the budget.

    Only cells on the diagonals ``first`` to ``last`` (place in the region less place in the passage)
    are computed.
    """
    width = last - first + 1
    text = np.frombuffer(region, dtype=np.uint8)
    far = budget + 1
    lanes = np.arange(width)
    at = first + lanes
    # One number holds the edits (high bits) and the start of the path, so that ties go to the first start.
    scale = np.int64(1) << 32
    cost = np.where((at >= 0) & (at <= len(text)), at, far * scale)
    for i, letter in enumerate(passage):
        column = at + i
        inside = (column >= 0) & (column < len(text))
        same = np.zeros(width, dtype=bool)
        same[inside] = text[column[inside]] == letter
        step = np.where(inside, cost + np.where(same, 0, scale), far * scale)
        gap = np.append(cost[1:], far * scale) + scale
        best = np.minimum(step, gap)
        # A skipped letter of the region moves one lane up at the price of one edit.
        cost = np.minimum.accumulate(best - lanes * scale) + lanes * scale
        cost[(column + 1 < 0) | (column + 1 > len(text))] = far * scale
        if cost.min() >= far * scale:
            return None
    lane = int(np.argmin(cost))
    edits, start = divmod(int(cost[lane]), int(scale))
    return edits, start, int(at[lane]) + len(passage)


def _summed(places: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different places in order, with the sum of their weights."""
    order = np.argsort(places, kind="stable")
    places, weights = places[order], weights[order]
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    return places[starts], np.add.reduceat(weights, starts) if len(starts) else weights


@dataclass
class PassageIndex:
    """Pieces of a bounded block of benchmark items, sorted by key.

    Pieces that repeat from one place to the next, as in a row of equal letters, are held as one run.
    ``short`` maps passages below the length of a piece to the ids of their items.
    """

    ids: list[int]
    passages: list[bytes]
    short: dict[bytes, list[int]] = field(default_factory=dict)
    keys: np.ndarray = field(init=False)
    items: np.ndarray = field(init=False)
    offsets: np.ndarray = field(init=False)
    lengths: np.ndarray = field(init=False)
    seen: np.ndarray = field(init=False)
    least_needed: int = field(init=False)

    def __post_init__(self):
        keys = [piece_keys(p) for p in self.passages]
        items = np.repeat(np.arange(len(keys), dtype=np.int64), [len(k) for k in keys])
        offsets = np.concatenate([*(np.arange(len(k)) for k in keys), np.empty(0, dtype=np.int64)])
        keys = np.concatenate([*keys, np.empty(0, dtype=np.uint64)])
        starts = self._run_starts(keys, offsets, items)
        runs = keys[starts], items[starts], offsets[starts], np.diff(starts, append=len(keys))
        order = np.argsort(runs[0], kind="stable")
        self.keys, self.items, self.offsets, self.lengths = (values[order] for values in runs)
        self.seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.seen[_filter_slots(self.keys)] = True
        self.least_needed = min(map(_pieces_needed, map(len, self.passages)), default=1)

    @staticmethod
    def _run_starts(keys: np.ndarray, places: np.ndarray, items: np.ndarray | None = None) -> np.ndarray:
        """Where a piece differs from the one a place before it."""
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (places[1:] != places[:-1] + 1)
        if items is not None:
            new[1:] |= items[1:] != items[:-1]
        return np.flatnonzero(new)

    def _diagonals(self, keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items and diagonals with shared pieces in order, and the number of pieces on each.

        A run of r places and one of s places share pieces on r + s - 1 diagonals, first more and more, then
        fewer. That takes far less than listing all pairs, and is summed up in portions of bounded size.
        """
        starts = self._run_starts(keys, places)
        runs, at, sizes = keys[starts], places[starts], np.diff(starts, append=len(keys))
        low = np.searchsorted(self.keys, runs, "left")
        counts = np.searchsorted(self.keys, runs, "right") - low
        shift = int(self.offsets.max() + self.lengths.max())
        span = int(places[-1]) + 2 + shift
        lengths = np.concatenate([[0], np.cumsum(self.lengths)])
        work = np.cumsum(counts * sizes + lengths[low + counts] - lengths[low])
        found = (np.empty(0, dtype=np.int64),) * 2
        begin = 0
        while begin < len(runs):
            done = work[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(work, done + PLACES_AT_ONCE, "right")))
            part = slice(begin, end)
            many = counts[part]
            which = np.repeat(low[part] - np.cumsum(many) + many, many) + np.arange(many.sum())
            r, s = np.repeat(sizes[part], many), self.lengths[which]
            first = np.repeat(at[part], many) - self.offsets[which] - s + 1
            wide = r + s - 1
            step = np.arange(wide.sum()) - np.repeat(np.cumsum(wide) - wide, wide)
            r, s, wide_each = (np.repeat(values, wide) for values in (r, s, wide))
            weights = np.minimum(np.minimum(step + 1, wide_each - step), np.minimum(r, s))
            codes = np.repeat(self.items[which] * span + first + shift, wide) + step
            summed = _summed(codes, weights)
            found = _summed(*(np.concatenate(pair) for pair in zip(found, summed))) if begin else summed
            begin = end
        return found[0] // span, found[0] % span - shift, found[1]

    def _bands(self, keys: np.ndarray) -> Iterator[tuple[int, int]]:
        """Items and diagonals where enough pieces are shared."""
        places = np.flatnonzero(self.seen[_filter_slots(keys)])
        if not len(self.keys) or len(places) < self.least_needed:
            return
        items, diagonals, pieces = self._diagonals(keys[places], places)
        edges = np.flatnonzero(np.diff(items, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            item, own = int(items[a]), diagonals[a:b]
            total = np.concatenate([[0], np.cumsum(pieces[a:b])])
            budget = edit_budget(len(self.passages[item]))
            needed = _pieces_needed(len(self.passages[item]))
            if total[-1] < needed:
                continue
            # Every diagonal opens a band as wide as the budget; overlapping full bands are one region.
            full = total[np.searchsorted(own, own + budget, "right")] - total[:-1] >= needed
            last = None
            for diagonal in own[full].tolist():
                if last is None or diagonal > last + budget:
                    last = diagonal
                    yield item, diagonal

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Occurrences as (item id, start, end, edits), with places in characters of the text."""
        data = squeezed(text)
        if data in self.short:
            return sorted((item, 0, len(text), 0) for item in self.short[data])
        found = []
        for item, diagonal in self._bands(piece_keys(data)):
            passage = self.passages[item]
            budget = edit_budget(len(passage))
            start = max(0, diagonal - budget)
            region = data[start : diagonal + len(passage) + 3 * budget]
            exact = region.find(passage)
            if exact >= 0:
                found.append((item, start + exact, start + exact + len(passage), 0))
                continue
            match = align(passage, region, diagonal - budget - start, diagonal + 2 * budget - start, budget)
            if match is not None:
                found.append((item, start + match[1], start + match[2], match[0]))
        if not found:
            return []
        owners = character_of_byte(text)[_KEPT[np.frombuffer(lowered(text), dtype=np.uint8)]]
        spans = {(self.ids[item], int(owners[a]), int(owners[b - 1]) + 1, edits) for item, a, b, edits in found}
        return sorted(spans)


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[PassageIndex]:
    """Indexes over the benchmark's items, each over a bounded amount of text."""
    ids, passages, short, size = [], [], {}, 0
    for row in benchmark.select(id_col, text_col).toLocalIterator():
        passage = squeezed(row[1])
        if row[0] is None or not passage:
            continue
        if len(passage) < Q:
            short.setdefault(passage, []).append(row[0])
        else:
            ids.append(row[0])
            passages.append(passage)
        size += len(passage)
        if size >= BLOCK_BYTES:
            yield PassageIndex(ids, passages, short)
            ids, passages, short, size = [], [], {}, 0
    if size:
        yield PassageIndex(ids, passages, short)


def _search(index: PassageIndex, docs: DataFrame, text: Column) -> Column:
    sent = docs.sparkSession.sparkContext.broadcast((index.ids, index.passages, index.short))

    @F.pandas_udf(HITS)
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        received = PassageIndex(*sent.value)
        for texts in batches:
            yield pd.Series(
                [[dict(zip(("item_id", "start", "end", "edits"), hit)) for hit in received.find(t)] for t in texts]
            )

    return hits(text)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """One row per occurrence: document id, ``item_id``, ``start``, ``end`` (characters), ``edits``.

    Allows edits in up to 5 % of a passage's letters and digits, counted in UTF-8 bytes. Items with
    fewer than 12 letters and digits occur all over ordinary texts; they are found where they are the whole
    document. Items without any, or without an id, are left out. Null and empty texts hold no passage. Items with equal text are each reported.

    The benchmark is searched for in blocks of bounded size, one pass over the documents each.
    """
    parts = [
        docs.select(F.col(id_col), F.explode(_search(index, docs, F.col(text_col))).alias("hit")).select(
            id_col, "hit.*"
        )
        for index in _blocks(benchmark, item_col, "text")
    ]
    if not parts:
        return docs.select(F.col(id_col), F.explode(F.array().cast(HITS)).alias("hit")).select(id_col, "hit.*")
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """The documents without any benchmark passage, columns unchanged."""
    for index in _blocks(benchmark, item_col, "text"):
        docs = docs.where(F.size(_search(index, docs, F.col(text_col))) == 0)
    return docs
