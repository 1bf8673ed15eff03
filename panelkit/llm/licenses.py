"""Licence notices in documents, found by shared word sequences and measured by alignment.

Templates and documents are reduced to fingerprints by winnowing: of the hashed word triples in every window,
the least one stays. Two texts with four words in a row in common therefore share a fingerprint. An inverted
index over the templates' fingerprints points to places where a notice may stand. There the template is
aligned with the text, which tells how much of it occurs and where.
Words that tell similar licences apart, such as the version, must all be there, and no others of them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.characters import character_of_byte, lowered
from panelkit.llm.license_templates import TELLING_PAIR, TELLING_WORDS, TEMPLATES

SEQUENCE = 3  # words hashed together
WINDOW = 2  # the shortest notices have no more than three triples
MIN_COVERAGE = 0.8
BAND = 3  # words that may be missing or added before the alignment leaves its band
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
FOUND = "array<struct<license:string,coverage:double,start:int,end:int>>"


def _words(text: str | None) -> list[bytes]:
    return lowered(text).translate(_WORD_BYTES).split()


def _hashes(words: np.ndarray) -> np.ndarray:
    """Hash of the word sequence that starts at each place."""
    count = max(0, len(words) - SEQUENCE + 1)
    hashes = np.zeros(count, dtype=np.uint64)
    for i in range(SEQUENCE):
        hashes = (hashes + words[i : i + count].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def winnowed(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Places of the hashes that are the least of some window, the last one among equals."""
    if len(hashes) <= window:
        return np.array([len(hashes) - 1 - int(np.argmin(hashes[::-1]))]) if len(hashes) else np.arange(0)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(np.arange(len(windows)) + window - 1 - np.argmin(windows, axis=1))


def align(template: list[int], words: list[int], diagonal: int) -> tuple[int, int, int]:
    """Best local alignment near a diagonal: (matched words, start, end) in ``words``.

    A match scores 1; a different, missing or added word costs 1. ``diagonal`` is the expected place
    in ``words`` less the place in the template; paths may stray ``BAND`` words from it.
    """
    nothing = (0, 0, 0)  # score, matched words, negated start
    best, best_end = nothing, 0
    before = [nothing] * (2 * BAND + 2)
    for i, wanted in enumerate(template):
        row = []
        left = nothing
        for lane in range(2 * BAND + 1):
            at = i + diagonal + lane - BAND
            cell = nothing
            if 0 <= at < len(words):
                score, matched, start = before[lane]
                if words[at] == wanted:
                    cell = (score + 1, matched + 1, start if score else -at)
                else:
                    cell = max((score - 1, matched, start), nothing)
                for score, matched, start in (before[lane + 1], left):
                    if score > 1:
                        cell = max(cell, (score - 1, matched, start))
                if cell[0] < 1:
                    cell = nothing
                if cell > best:
                    best, best_end = cell, at + 1
            row.append(cell)
            left = cell
        before = [*row, nothing]
    return best[1], -best[2], best_end


class TemplateIndex:
    """Inverted index from fingerprints to templates and places in them."""

    def __init__(self, templates: dict[str, list[str]]):
        self.names = [name for name, texts in templates.items() for _ in texts]
        texts = [_words(text) for texts in templates.values() for text in texts]
        told_apart = {word.encode() for word in TELLING_WORDS.union(TELLING_PAIR)}
        known = {w for words in texts for w in words} | told_apart
        self.number = {word: i + 1 for i, word in enumerate(sorted(known))}
        self.texts = [[self.number[w] for w in words] for words in texts]
        self.telling_words = {
            number for word, number in self.number.items() if word.decode() in TELLING_WORDS or re.search(rb"\d", word)
        }
        self.telling_pair = tuple(self.number[word.encode()] for word in TELLING_PAIR)
        self.telling = [self.telling_in(words) for words in self.texts]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for which, words in enumerate(self.texts):
            hashes = _hashes(np.array(words))
            for place in winnowed(hashes).tolist():
                self.places[int(hashes[place])].append((which, place))
        self.keys = np.array(sorted(self.places), dtype=np.uint64)

    def telling_in(self, words: list[int]) -> set[int]:
        """Words among these that tell similar licences apart; -1 stands for the telling pair."""
        found = self.telling_words.intersection(words)
        return found | {-1} if self.telling_pair in zip(words, words[1:]) else found

    def find(self, text: str | None, min_coverage: float) -> list[tuple[str, float, int, int]]:
        """Notices as (licence, coverage, start, end), with places in characters of the text.

        Of notices that overlap, the one with more matched words stays, then the better covered one.
        """
        number = self.number.get
        words = np.array([number(word, 0) for word in _words(text)], dtype=np.int64)
        hashes = _hashes(words)
        prints = winnowed(hashes)
        shared = prints[np.isin(hashes[prints], self.keys)]
        if not len(shared):
            return []
        starts = {
            (which, int(place) - offset)
            for key, place in zip(hashes[shared], shared)
            for which, offset in self.places[int(key)]
        }
        matches = []
        covered: dict[int, int] = {}  # end of the last aligned part by template
        for which, diagonal in sorted(starts):
            template = self.texts[which]
            if diagonal + BAND < covered.get(which, -BAND):
                continue
            first = max(0, diagonal - BAND)
            region = words[first : diagonal + len(template) + BAND].tolist()
            if not self.telling[which] <= self.telling_in(region):
                continue
            matched, start, end = align(template, region, diagonal - first)
            coverage = matched / len(template)
            if coverage >= min_coverage and self.telling_in(region[start:end]) == self.telling[which]:
                covered[which] = first + end
                matches.append((-matched, -coverage, self.names[which], first + start, first + end))
        chosen: list[tuple] = []
        for match in sorted(matches):
            if all(match[4] <= other[3] or match[3] >= other[4] for other in chosen):
                chosen.append(match)
        if not chosen:
            return []
        marks = np.frombuffer(lowered(text).translate(_WORD_BYTES), dtype=np.uint8) != 32
        edges = np.flatnonzero(np.diff(marks, prepend=False, append=False))
        owner = character_of_byte(text)
        return sorted(
            (name, -coverage, int(owner[edges[2 * start]]), int(owner[edges[2 * end - 1] - 1]) + 1)
            for _, coverage, name, start, end in chosen
        )


def scan_licenses(
    docs: DataFrame,
    templates: dict[str, list[str]] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per notice: document id, ``license``, ``coverage``, ``start`` and ``end`` (characters).

    ``coverage`` is the share of the template's words that occur there in order, at least
    ``min_coverage``; version numbers and words like "Lesser" must be the template's. Letter case,
    punctuation and white space do not count. Null and empty texts have no notice; repeated rows are
    reported once each.
    """

    @F.pandas_udf(FOUND)
    def notices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = TemplateIndex(templates)
        names = ("license", "coverage", "start", "end")
        for texts in batches:
            yield pd.Series([[dict(zip(names, found)) for found in index.find(t, min_coverage)] for t in texts])

    return docs.select(F.col(id_col), F.explode(notices(F.col(text_col))).alias("found")).select(id_col, "found.*")
