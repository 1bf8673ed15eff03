"""Toxicity scores from a factorisation machine over hashed terms.

A text counts as the set of its words and word stems. Besides a weight, every term has a vector, and
each pair of terms in a text adds the product of their vectors. So a word that is harmless alone can
count against a text where it meets another one. The model is small and fitted on a bounded
sample of labelled texts; scoring runs over whole texts on all executors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from panelkit.llm.characters import lowered

SLOTS = 1 << 20  # hashed terms
STEM_BYTES = 5
FACTORS = 4
TRAINING_ROWS = 10_000  # labelled texts that the model is fitted on at most
MIN_TEXTS = 3  # training texts that a term must occur in
MIN_SURPRISE = 3.0  # standard errors between a term's toxic share and the overall one
MIN_PAIR_TEXTS = 5  # toxic texts that two terms must share to count as a pair
MIN_PAIR_SURPRISE = 6.0  # standard errors; more than for terms, as there are far more pairs
BLOCK = 2048  # texts or terms that are counted at once
EPOCHS = 12
_LETTERS_ONLY = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> np.ndarray:
    """Sorted hash slots of the words of a text and of their first bytes, each once."""
    words = set(lowered(text).translate(_LETTERS_ONLY).split())
    stems = {word[:STEM_BYTES] for word in words if len(word) > STEM_BYTES}
    crc = zlib.crc32
    slots = [crc(word) % SLOTS for word in words]
    slots += [crc(stem, 1) % SLOTS for stem in stems]
    return np.unique(np.array(slots, dtype=np.int32))


@dataclass
class FactorizationMachine:
    """Model parameters; ``place`` maps a hash slot to its row, or to -1 if it does not count."""

    bias: float
    place: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def raw_score(self, slots: np.ndarray) -> float:
        rows = self.place[slots]
        rows = rows[rows >= 0]
        if not len(rows):
            return self.bias
        vectors = self.vectors[rows]
        pairs = (vectors.sum(axis=0) ** 2).sum() - (vectors**2).sum()
        return float(self.bias + self.weights[rows].sum() + pairs / 2)

    def score(self, slots: np.ndarray) -> float:
        """Probability that the text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.raw_score(slots), -500, 500))))


def _count(texts: list[np.ndarray]) -> np.ndarray:
    """Number of texts that each slot occurs in."""
    return np.bincount(np.concatenate([np.empty(0, dtype=np.int32), *texts]), minlength=SLOTS)


def _surprise(toxic: np.ndarray, total: np.ndarray, share: np.ndarray | float) -> np.ndarray:
    """Standard errors by which the toxic texts exceed this share of all of them."""
    expected = total * share
    return (toxic - expected) / np.sqrt(np.maximum(expected * (1 - share), 0.05))


def _telling_terms(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Slots whose texts are toxic clearly more or less often than all texts, alone or in a pair."""
    total = _count(texts)
    toxic = _count([t for t, y in zip(texts, labels) if y])
    telling = (total >= MIN_TEXTS) & (np.abs(_surprise(toxic, total, labels.mean())) >= MIN_SURPRISE)
    # Beside a word that is toxic by itself any other word would seem to make a telling pair.
    insult = telling & (2 * toxic > total)
    open_texts = [(t, y) for t, y in zip(texts, labels) if not insult[t].any()]
    telling[_paired_terms([t for t, _ in open_texts], np.array([y for _, y in open_texts]))] = True
    return np.flatnonzero(telling)


def _paired_terms(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Slots that occur in toxic texts together with another one clearly more often than either alone."""
    total = _count(texts)
    toxic = _count([t for t, y in zip(texts, labels) if y])
    known = np.flatnonzero(toxic >= MIN_PAIR_TEXTS)
    place = np.full(SLOTS, -1, dtype=np.int32)
    place[known] = np.arange(len(known))
    rows = [r[r >= 0] for r in (place[t] for t in texts)]
    shares = toxic[known] / total[known]
    found = np.zeros(len(known), dtype=bool)
    for first in range(0, len(known), BLOCK):
        last = min(first + BLOCK, len(known))
        both = np.zeros((2, last - first, len(known)), dtype=np.float32)  # texts with both terms: all, toxic
        for at in range(0, len(rows), BLOCK):
            part, toxic_part = rows[at : at + BLOCK], labels[at : at + BLOCK] > 0
            holds = np.zeros((len(part), len(known)), dtype=np.float32)
            holds[np.repeat(np.arange(len(part)), [len(r) for r in part]), np.concatenate(part)] = 1
            both[0] += holds[:, first:last].T @ holds
            both[1] += holds[toxic_part, first:last].T @ holds[toxic_part]
        for i, (all_texts, toxic_texts) in enumerate(zip(*both), first):
            alone = np.maximum(shares, shares[i])
            pairs = (toxic_texts >= MIN_PAIR_TEXTS) & (_surprise(toxic_texts, all_texts, alone) >= MIN_PAIR_SURPRISE)
            found[i] = pairs.any()
    return known[found]


def fit(texts: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> FactorizationMachine:
    """Fit the machine on term slots and 0/1 labels by stochastic gradient steps (AdaGrad).

    Without texts of both labels every score is the share of toxic ones, or 0 without any text.
    """
    labels = np.asarray(labels, dtype=np.float64)
    share = float(labels.mean()) if len(labels) else 0.0
    bias = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
    place = np.full(SLOTS, -1, dtype=np.int32)
    if share in (0.0, 1.0):
        return FactorizationMachine(bias, place, np.zeros(1), np.zeros((1, FACTORS)))
    telling = _telling_terms(texts, labels)
    place[telling] = np.arange(len(telling))
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(
        bias, place, np.zeros(len(telling) + 1), rng.normal(0, 0.01, (len(telling) + 1, FACTORS))
    )
    rows = [r[r >= 0] for r in (place[t] for t in texts)]
    squares_w, squares_v, squares_bias = np.full(len(model.weights), 1e-6), np.full(model.vectors.shape, 1e-6), 1e-6
    rate, decay = 0.1, 1e-4
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            at = rows[i]
            vectors = model.vectors[at]
            together = vectors.sum(axis=0)
            raw = model.bias + model.weights[at].sum() + ((together**2).sum() - (vectors**2).sum()) / 2
            error = 1 / (1 + np.exp(-np.clip(raw, -500, 500))) - labels[i]
            squares_bias += error**2
            model.bias -= rate * error / np.sqrt(squares_bias)
            if not len(at) or abs(error) < 1e-3:
                continue
            step_w = error + decay * model.weights[at]
            step_v = error * (together - vectors) + decay * vectors
            squares_w[at] += step_w**2
            squares_v[at] += step_v**2
            model.weights[at] -= rate * step_w / np.sqrt(squares_w[at])
            model.vectors[at] -= rate * step_v / np.sqrt(squares_v[at])
    return model


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = TRAINING_ROWS,
) -> FactorizationMachine:
    """Fit a model on the labelled documents, at most ``max_rows`` of them, chosen by a hash of the id.

    Only the hashed terms of these texts reach the driver. Rows with a null label or id, and labels
    of documents that do not exist, are left out; a repeated label row counts once.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = (
        known.groupBy(F.col(id_col).alias("_id"))
        .agg(F.max(label_col).alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_rows)
    )

    @F.pandas_udf(ArrayType(IntegerType()))
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([terms(t) for t in texts])

    sample = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
    rows = sample.select("_id", "_label", hashed("_text").alias("terms")).toArrow().sort_by("_id")
    texts = [part.values.to_numpy() for part in rows["terms"].combine_chunks()]
    return fit(texts, rows["_label"].to_numpy())


def toxicity(model: FactorizationMachine, text: Column, docs: DataFrame) -> Column:
    """Score of each text from 0 to 1; a null or empty text scores like one without telling terms."""
    sent = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf(DoubleType())
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        received = FactorizationMachine(**sent.value)
        for texts in batches:
            yield pd.Series([received.score(terms(t)) for t in texts], dtype="float64")

    return scored(text)
