"""Percentage, ratio and rounding expressions with explicit handling of zero bases."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Union[Column, str]


def as_column(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """``numerator / denominator``, null when the denominator is 0 or null."""
    den = as_column(denominator)
    return F.when(den != 0, as_column(numerator) / den)


def pct_reduction(old: ColumnLike, new: ColumnLike) -> Column:
    """``(old - new) / old * 100``: positive when the value fell; null when ``old`` is 0."""
    o, n = as_column(old), as_column(new)
    return safe_ratio(o - n, o) * 100


def pct_growth(old: ColumnLike, new: ColumnLike) -> Column:
    """``(new - old) / old * 100``: positive when the value rose; null when ``old`` is 0."""
    o, n = as_column(old), as_column(new)
    return safe_ratio(n - o, o) * 100


def pct_gap(value: ColumnLike, reference: ColumnLike) -> Column:
    """How far ``value`` lies above (positive) or below ``reference``, in percent of it."""
    v, r = as_column(value), as_column(reference)
    return safe_ratio(v - r, r) * 100


def index_to_base(value: ColumnLike, base: ColumnLike, scale: float = 100.0) -> Column:
    """``value / base * scale``; null when the base is 0."""
    return safe_ratio(value, base) * scale


def round_half_up(c: ColumnLike, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero (Spark's ``round``)."""
    return F.round(as_column(c), scale)


def current_period() -> Column:
    """The current calendar year, the default upper bound of accepted periods."""
    return F.year(F.current_date())
