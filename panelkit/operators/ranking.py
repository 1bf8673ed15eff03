"""Leaders, top-k lists, ranks and the counter-trend report.

Per-group winners are aggregates (``min`` of a struct), which combine inside each task before
the shuffle. Per-group top-k uses ``row_number`` filtered to ``<= k``, which Spark plans as a
``WindowGroupLimit`` that keeps only k rows per group in every task before the shuffle. Ranks over
a whole period come from :mod:`panelkit.operators.order_stats`, which spreads one large period
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.arithmetic import pct_reduction, round_half_up, safe_ratio
from panelkit.operators.change import endpoint_values
from panelkit.operators.order_stats import rank_within
from panelkit.spec import CARBON_PANEL, Panel


def best_per_group(df: DataFrame, by: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """Per ``by``: the row with the smallest ``order`` (compared left to right, a null after any
    value), returning ``by``, ``order`` and ``carry`` columns of that row."""
    keys = []
    for i, c in enumerate(order):
        keys += [F.col(c).isNull().alias(f"_null{i}"), F.col(c)]
    packed = F.struct(*keys, *[F.col(c) for c in carry])
    best = df.groupBy(*by).agg(F.min(packed).alias("_best"))
    return best.select(*by, *[F.col(f"_best.{c}").alias(c) for c in order + carry])


def top_k_per_group(
    df: DataFrame, by: list[str], order: list[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order`` (a total order), numbered 1..k."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def efficiency_ranks(entity_gold: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Per entity row: output per unit of intensity (``1 / intensity``, null at 0) and its rank
    within the period, highest first, null efficiencies last and sharing one rank."""
    i = panel.mean_of(panel.intensity)
    scored = entity_gold.select(
        panel.period, *panel.series, safe_ratio(F.lit(1.0), F.col(i)).alias("efficiency")
    )
    ranked = rank_within(scored, panel.period, "efficiency", "efficiency_rank")
    return ranked.select(panel.period, *panel.series, "efficiency", "efficiency_rank")


def counter_trend(
    entity_gold: DataFrame,
    group_gold: DataFrame,
    start: int,
    end: int,
    k: int = 10,
    require_group_improved: bool = False,
    panel: Panel = CARBON_PANEL,
) -> DataFrame:
    """Series whose intensity rose most between two periods, beside their group's change.

    A series needs rows in both periods. ``entity_improvement_pct`` is its intensity reduction
    (negative = worse); only negative ones are kept. ``group_improvement_pct`` is the group's
    reduction. With ``require_group_improved`` the group's reduction must be positive. The ``k``
    worst by unrounded improvement (ties by key, label, group) are returned, both values rounded
    to 2 decimals; ``orderBy().limit()`` keeps only the top k per task before gathering.
    """
    i = panel.mean_of(panel.intensity)
    series = endpoint_values(entity_gold, panel.series, panel.period, [i], start, end)
    series = series.where(F.col(f"{i}_start").isNotNull() & F.col(f"{i}_end").isNotNull())
    series = series.withColumn("_entity", pct_reduction(f"{i}_start", f"{i}_end")).where(
        F.col("_entity") < 0
    )
    groups = endpoint_values(group_gold, [panel.group], panel.period, [i], start, end).select(
        panel.group, pct_reduction(f"{i}_start", f"{i}_end").alias("_group")
    )
    joined = series.join(groups, panel.group, "left")
    if require_group_improved:
        joined = joined.where(F.col("_group") > 0)
    top = joined.orderBy(
        F.col("_entity").asc(),
        F.col(panel.key).asc_nulls_last(),
        F.col(panel.label).asc_nulls_last(),
        F.col(panel.group).asc_nulls_last(),
    ).limit(k)
    return top.select(
        panel.label,
        panel.key,
        panel.group,
        round_half_up("_entity").alias("entity_improvement_pct"),
        round_half_up("_group").alias("group_improvement_pct"),
    )
