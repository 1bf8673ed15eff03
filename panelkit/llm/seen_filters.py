"""Bloom filters that tell which keys of a large table may occur more than once.

Keys that occur once need no shuffle when repeats are looked for. The filters grow with the number of
keys, are filled where the rows are, and reach driver and executors as bitmaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BITS_PER_KEY = 8
LEAST_BITS = 1 << 20
BLOCK_BYTES = 1 << 16
HASHES = 2


def filter_bits(keys: int, most_bits: int) -> int:
    """Bits of a filter for this many keys."""
    return min(most_bits, max(LEAST_BITS, 1 << (keys * BITS_PER_KEY).bit_length()))


def _mask(places: np.ndarray) -> np.ndarray:
    return np.left_shift(1, (places & np.uint64(7)).astype(np.uint8), dtype=np.uint8)


def all_set(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether a filter holds all places of each column."""
    return (bits[places >> np.uint64(3)] & _mask(places) != 0).all(axis=0)


class SeenFilters:
    """Two Bloom filters over 16-byte keys: those seen at all, and those seen again.

    With several ``parts`` the keys are dealt out by their bits, and these filters hold one ``part`` of them.
    """

    def __init__(self, bits: int, parts: int, part: int):
        self.bits, self.parts, self.part = bits, parts, part

    def places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Which keys belong to this part, and their places in the filters."""
        numbers = np.frombuffer(b"".join(keys), dtype=np.uint64).reshape(-1, 2)
        mine = np.flatnonzero(numbers[:, 1] % np.uint64(self.parts) == self.part)
        first, second = numbers[mine, 0], numbers[mine, 1] // np.uint64(self.parts)
        return mine, np.stack([(first + np.uint64(i) * second) % np.uint64(self.bits) for i in range(HASHES)])

    def fill(self, batches: Iterator[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Both filters over batches of keys."""
        once, twice = (np.zeros(self.bits // 8, dtype=np.uint8) for _ in range(2))
        for keys in batches:
            places = self.places(keys)[1]
            places = places[:, np.lexsort(places)]
            again = all_set(once, places)
            again[1:] |= (places[:, 1:] == places[:, :-1]).all(axis=0)
            for bits, touched in ((twice, places[:, again]), (once, places)):
                np.bitwise_or.at(bits, touched >> np.uint64(3), _mask(touched))
        return once, twice

    def of_repeats(self, keys: DataFrame) -> np.ndarray:
        """The filter of keys seen again in the whole table ``keys``, which has one column of arrays of keys.

        Each task fills filters over its own rows. Combining two of them moves to the second filter what both
        have in the first. They travel in blocks, so the tasks that combine them hold little, and only the
        finished second filter reaches the driver.
        """

        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            once, twice = self.fill(batch.column(0).flatten().to_pylist() for batch in batches)
            for at in range(0, len(once), BLOCK_BYTES):
                block = once[at : at + BLOCK_BYTES]
                if block.any():
                    again = twice[at : at + BLOCK_BYTES]
                    yield pa.RecordBatch.from_pydict({"at": [at], "once": [block.tobytes()], "twice": [again.tobytes()]})

        def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for at, blocks in groupby(rows, key=itemgetter("at")):
                once = twice = np.uint8(0)
                for block in blocks:
                    more, again = (np.frombuffer(block[name], dtype=np.uint8) for name in ("once", "twice"))
                    once, twice = once | more, twice | again | (once & more)
                yield pa.RecordBatch.from_pydict({"at": [at], "twice": [twice.tobytes()]})

        filled = keys.mapInArrow(fill, "at long, once binary, twice binary")
        combined = filled.repartition("at").sortWithinPartitions("at").mapInArrow(combine, "at long, twice binary")
        whole = np.zeros(self.bits // 8, dtype=np.uint8)
        for row in combined.collect():  # as much as the filter holds
            whole[row["at"] : row["at"] + BLOCK_BYTES] = np.frombuffer(row["twice"], dtype=np.uint8)
        return whole
