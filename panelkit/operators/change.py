"""Change over time: endpoint comparisons, previous-period change, base-100 indices, trends.

Endpoint values are read with a conditional aggregate per series (one pass, one shuffle, no
self-join). Windows are partitioned by a whole series (or group), whose size is bounded by the
number of periods, never by the number of entities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.arithmetic import index_to_base, pct_gap, pct_growth, pct_reduction
from panelkit.spec import CARBON_PANEL, Panel


def endpoint_values(
    df: DataFrame, by: list[str], period: str, measures: list[str], start: int, end: int
) -> DataFrame:
    """Per ``by``: each measure at ``start`` and at ``end`` (null when that period is absent).

    Expects at most one row per ``by`` and period. Only rows of the two periods are read, so a
    partitioned input prunes every other period.
    """
    rows = df.where(F.col(period).isin(start, end))
    aggs = []
    for m in measures:
        aggs.append(F.max(F.when(F.col(period) == start, F.col(m))).alias(f"{m}_start"))
        aggs.append(F.max(F.when(F.col(period) == end, F.col(m))).alias(f"{m}_end"))
    return rows.groupBy(*by).agg(*aggs)


def endpoint_change(
    gold: DataFrame, by: list[str], start: int, end: int, panel: Panel = CARBON_PANEL
) -> DataFrame:
    """Per ``by``: ``intensity_reduction_pct`` and ``gdp_growth_pct`` from ``start`` to ``end``.

    Each is null when either endpoint is missing or the start value is 0. Not rounded.
    """
    i, g = panel.mean_of(panel.intensity), panel.mean_of(panel.wealth)
    ends = endpoint_values(gold, by, panel.period, [i, g], start, end)
    return ends.select(
        *by,
        pct_reduction(f"{i}_start", f"{i}_end").alias("intensity_reduction_pct"),
        pct_growth(f"{g}_start", f"{g}_end").alias("gdp_growth_pct"),
    )


def decoupling_flags(change: DataFrame) -> DataFrame:
    """Add ``is_decoupled``: GDP grew and intensity fell or stayed flat; null if either is null."""
    growth, reduction = F.col("gdp_growth_pct"), F.col("intensity_reduction_pct")
    flag = F.when(growth.isNotNull() & reduction.isNotNull(), (growth > 0) & (reduction >= 0))
    return change.withColumn("is_decoupled", flag)


def decoupled_share(entity_flags: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Per group: series with a known flag, how many decoupled, and their share."""
    known = entity_flags.where(F.col("is_decoupled").isNotNull())
    return (
        known.groupBy(panel.group)
        .agg(
            F.count(F.lit(1)).alias("series"),
            F.sum(F.col("is_decoupled").cast("bigint")).alias("decoupled"),
        )
        .withColumn("share", F.col("decoupled") / F.col("series"))
    )


def previous_period_change(
    gold: DataFrame, panel: Panel = CARBON_PANEL, by: list[str] | None = None
) -> DataFrame:
    """Per series row with an earlier row: the previous reported period and both changes since.

    A series is ``by`` (default the entity series: label, key, group). ``lag`` over a window
    partitioned by the series and ordered by period; the previous row is the latest earlier
    period, not necessarily the period before. A series holds at most one row per period, so a
    window partition is bounded by the number of periods.
    """
    by = by or panel.series
    i, g = panel.mean_of(panel.intensity), panel.mean_of(panel.wealth)
    w = Window.partitionBy(*by).orderBy(panel.period)
    prev = gold.select(
        *by,
        panel.period,
        i,
        g,
        F.lag(panel.period).over(w).alias("prev_year"),
        F.lag(i).over(w).alias("_prev_i"),
        F.lag(g).over(w).alias("_prev_g"),
    )
    return prev.where(F.col("prev_year").isNotNull()).select(
        *by,
        panel.period,
        "prev_year",
        pct_reduction("_prev_i", i).alias("intensity_reduction_pct"),
        pct_growth("_prev_g", g).alias("gdp_growth_pct"),
    )


def rebase_index(
    df: DataFrame, by: list[str], period: str, measures: list[str], base: float = 100.0
) -> DataFrame:
    """Add ``{measure}_index``: the value over its value in the earliest period of ``by`` times
    ``base``; null when that first value is 0.

    ``min_by`` over a window partitioned by ``by`` (no ordering, so the frame is the whole
    partition) finds the earliest period's value without a join.
    """
    w = Window.partitionBy(*by)
    return df.withColumns(
        {
            f"{m}_index": index_to_base(F.col(m), F.min_by(F.col(m), F.col(period)).over(w), base)
            for m in measures
        }
    )


def group_base100_long(group_gold: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Both base-100 indices per group and period in long form: indicator and value."""
    i, g = panel.mean_of(panel.intensity), panel.mean_of(panel.wealth)
    indexed = rebase_index(group_gold, [panel.group], panel.period, [g, i])
    wide = indexed.select(
        panel.group,
        panel.period,
        F.col(f"{g}_index").alias(f"{panel.wealth}_index"),
        F.col(f"{i}_index").alias(f"{panel.intensity}_index"),
    )
    return wide.unpivot(
        [panel.group, panel.period],
        [f"{panel.wealth}_index", f"{panel.intensity}_index"],
        "indicator",
        "value",
    )


def entity_base100(entity_gold: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Both base-100 indices per series row, from the series' own earliest period."""
    i, g = panel.mean_of(panel.intensity), panel.mean_of(panel.wealth)
    indexed = rebase_index(entity_gold, panel.series, panel.period, [g, i])
    return indexed.select(
        *panel.series,
        panel.period,
        F.col(f"{g}_index").alias(f"{panel.wealth}_index"),
        F.col(f"{i}_index").alias(f"{panel.intensity}_index"),
    )


def intensity_trend(entity_gold: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Per series with two or more rows: row count, least-squares slope of intensity on period
    (change per period) and the mean intensity. One aggregate; ``regr_slope`` is mergeable."""
    i = panel.mean_of(panel.intensity)
    return (
        entity_gold.groupBy(*panel.series)
        .agg(
            F.count(F.lit(1)).alias("n_years"),
            F.regr_slope(F.col(i), F.col(panel.period).cast("double")).alias("slope"),
            F.avg(i).alias(f"mean_{panel.intensity}"),
        )
        .where(F.col("n_years") >= 2)
    )


def gap_to_group(entity_gold: DataFrame, group_gold: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Per entity row whose ``(period, group)`` has a group row: percent gap of each mean to the
    group's mean (null when the group's value is 0)."""
    i, g = panel.mean_of(panel.intensity), panel.mean_of(panel.wealth)
    groups = group_gold.select(
        panel.period, panel.group, F.col(i).alias("_group_i"), F.col(g).alias("_group_g")
    )
    return entity_gold.join(groups, [panel.period, panel.group], "inner").select(
        panel.period,
        panel.label,
        panel.key,
        panel.group,
        pct_gap(i, "_group_i").alias("intensity_gap_pct"),
        pct_gap(g, "_group_g").alias("gdp_gap_pct"),
    )
