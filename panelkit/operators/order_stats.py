"""Order statistics over large groups: ranks and exact interpolated quantiles.

Both need, for each value, how many rows of its group come before it. A window over a whole
group would sort the group in one task, and a group (a year, a region) can hold a large share of
all rows. These operators count rows per distinct value and accumulate the counts within value
buckets instead, so the work of one group is spread over many tasks and no group's values are
gathered in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cols(by: str | list[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def rows_before(
    df: DataFrame, by: str | list[str], value: str, descending: bool = False, rows_per_bucket: int = 10_000
) -> DataFrame:
    """Per distinct ``(by, value)``: its row count ``_n``, ``_before``, the number of the
    group's rows ordered strictly before it (nulls last, ``value`` not NaN), and ``_size``, the
    group's row count.

    A window over a whole group would sort it in one task. Here rows are first counted per
    distinct value (an aggregate, so heavily repeated values combine before shuffling). The
    running count is split by a value bucket, a monotone function of the value, so each window holds
    one bucket's distinct values; a bucket's offset is a running sum over the group's bucket totals, a
    small table. The buckets get finer as rows are added: 64 per doubling of the value and one more
    for every ``rows_per_bucket`` rows. ``df`` is counted for that, so pass stored rows.
    Every step is a deterministic function of the data, so recomputing any part agrees.
    """
    keys = _cols(by)
    v = F.col(value)
    buckets_per_octave = 64 + df.count() // rows_per_bucket
    magnitude = F.signum(v) * F.log1p(F.abs(v)) / math.log(2) * buckets_per_octave
    step = -F.floor(magnitude) if descending else F.floor(magnitude)
    bucket = F.when(v.isNull(), F.lit(_NULL_BUCKET)).otherwise(step).cast("long")
    order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_b", bucket)
    earlier = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = counts.withColumn("_in_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    totals = counts.groupBy(*keys, "_b").agg(F.sum("_n").alias("_bn"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_b",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bn").over(Window.partitionBy(*keys)).alias("_size"),
    )
    return local.join(offsets, [*keys, "_b"], "inner").select(
        *keys, value, "_n", (F.col("_offset") + F.col("_in_bucket")).alias("_before"), "_size"
    )


def rank_within(df: DataFrame, by: str | list[str], value: str, rank_name: str = "rank") -> DataFrame:
    """``rank()`` of ``value`` descending within ``by``: ties share a rank, the next rank skips,
    nulls come last and share one rank. The rank is ``1 +`` the rows before the value
    (:func:`rows_before`), joined back to the rows null-safely on ``(by, value)``."""
    keys = _cols(by)
    ranks = rows_before(df, keys, value, descending=True).select(
        *[F.col(k).alias(f"_rank_by{i}") for i, k in enumerate(keys)],
        F.col(value).alias("_rank_value"),
        (F.col("_before") + 1).cast("int").alias(rank_name),
    )
    cond = df[value].eqNullSafe(ranks["_rank_value"])
    for i, k in enumerate(keys):
        cond = cond & (df[k] == ranks[f"_rank_by{i}"])
    drop = [f"_rank_by{i}" for i in range(len(keys))] + ["_rank_value"]
    return df.join(ranks, cond, "inner").drop(*drop)


def interpolated_quantile(df: DataFrame, by: str | list[str], value: str, q: float, name: str) -> DataFrame:
    """Exact ``q`` quantile of ``value`` per ``by`` with linear interpolation between ranks.

    With a group's ``n`` non-null values sorted as ``x_0 .. x_(n-1)`` and ``h = q (n - 1)``, the
    result is ``x_floor(h) + (h - floor(h)) (x_floor(h)+1 - x_floor(h))``. The two order
    statistics are found from :func:`rows_before` (a distinct value covers positions
    ``_before .. _before + _n - 1``), so no group's values are gathered in one task.
    """
    keys = _cols(by)
    positions = rows_before(df.where(F.col(value).isNotNull()), keys, value)
    h = F.lit(q) * (F.col("_size") - 1)
    lo = F.floor(h)
    hi = F.least(lo + 1, F.col("_size") - 1)

    def covers(pos):
        return (F.col("_before") <= pos) & (pos < F.col("_before") + F.col("_n"))

    picked = positions.select(
        *keys,
        (h - lo).alias("_frac"),
        F.when(covers(lo), F.col(value)).alias("_x_lo"),
        F.when(covers(hi), F.col(value)).alias("_x_hi"),
    ).where(F.col("_x_lo").isNotNull() | F.col("_x_hi").isNotNull())
    ends = picked.groupBy(*keys).agg(
        F.max("_x_lo").alias("_x_lo"), F.max("_x_hi").alias("_x_hi"), F.max("_frac").alias("_frac")
    )
    return ends.select(
        *keys, (F.col("_x_lo") + F.col("_frac") * (F.col("_x_hi") - F.col("_x_lo"))).alias(name)
    )


# Bucket of null values: after every bucket of a finite value.
_NULL_BUCKET = 1 << 40
