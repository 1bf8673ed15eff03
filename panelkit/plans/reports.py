"""Reports and chart datasets over the gold tables.

Each function takes gold DataFrames (stored tables or lazily built ones) and returns a
DataFrame; nothing is collected. The insight report and the dashboard compute every number for
all years and groups at once instead of one selection at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.arithmetic import round_half_up
from panelkit.operators.aggregates import period_kpis, period_quantile
from panelkit.operators.change import endpoint_change, group_base100_long
from panelkit.operators.cleaning import pick_measure
from panelkit.operators.ranking import best_per_group, counter_trend, top_k_per_group
from panelkit.spec import CARBON_PANEL, Panel

# Default report parameters: the cross-section year and the endpoints of change reports.
REPORT_YEAR = 2023
START_YEAR = 1990
END_YEAR = 2023
TOP_K = 10
CAP_QUANTILE = 0.95


def group_leaders(entity_gold: DataFrame, year: int = REPORT_YEAR, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Lowest-intensity entity of each group in ``year`` (ties: smallest key, then label), cleanest
    group first."""
    i, g = panel.mean_of(panel.intensity), panel.mean_of(panel.wealth)
    rows = entity_gold.where(F.col(panel.period) == year)
    best = best_per_group(rows, [panel.group], [i, panel.key, panel.label], [g])
    return best.select(panel.group, panel.label, panel.key, i, g).orderBy(i, panel.group)


def group_leaders_all_periods(entity_gold: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Lowest-intensity entity of each ``(period, group)``."""
    i, g = panel.mean_of(panel.intensity), panel.mean_of(panel.wealth)
    best = best_per_group(entity_gold, [panel.period, panel.group], [i, panel.key, panel.label], [g])
    return best.select(panel.period, panel.group, panel.label, panel.key, i, g)


def group_change(
    group_gold: DataFrame, start: int = START_YEAR, end: int = END_YEAR, panel: Panel = CARBON_PANEL
) -> DataFrame:
    """Per group: intensity reduction and GDP growth in percent from ``start`` to ``end``, rounded
    to 2 decimals (halves away from zero), largest reduction first."""
    change = endpoint_change(group_gold, [panel.group], start, end, panel)
    rounded = change.select(
        panel.group,
        round_half_up("intensity_reduction_pct").alias("intensity_reduction_pct"),
        round_half_up("gdp_growth_pct").alias("gdp_growth_pct"),
    )
    return rounded.orderBy(F.col("intensity_reduction_pct").desc_nulls_last(), panel.group)


def group_coverage(group_gold: DataFrame, year: int = REPORT_YEAR, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Distinct keys behind each group's figure in ``year``, best covered group first."""
    covered = group_gold.where(F.col(panel.period) == year).select(panel.group, "countries_count")
    return covered.orderBy(F.col("countries_count").desc(), panel.group)


@dataclass
class InsightReport:
    """The four insight tables, each a lazy DataFrame."""

    leaders: DataFrame
    regional_change: DataFrame
    coverage: DataFrame
    counter_trend: DataFrame

    def as_long(self) -> DataFrame:
        """All four tables in one frame: ``section``, ``region``, ``entity``, ``measure``, ``value``.

        Every measure of every row is a row here; ``entity`` is null for figures of a whole region.
        """
        entity = F.concat_ws(" ", "country", F.concat(F.lit("("), "iso_code", F.lit(")")))
        whole_region = F.lit(None).cast("string")
        return (
            _long(self.leaders, "leaders", entity, ["avg_carbon_intensity", "avg_gdp_per_capita"])
            .unionByName(
                _long(
                    self.regional_change, "regional_change", whole_region, ["intensity_reduction_pct", "gdp_growth_pct"]
                )
            )
            .unionByName(_long(self.coverage, "coverage", whole_region, ["countries_count"]))
            .unionByName(
                _long(self.counter_trend, "counter_trend", entity, ["entity_improvement_pct", "group_improvement_pct"])
            )
        )


def _long(table: DataFrame, section: str, entity: Column, measures: list[str]) -> DataFrame:
    """One row per row of ``table`` and measure."""
    pairs = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures))
    named = table.select(F.lit(section).alias("section"), "region", entity.alias("entity"), F.explode(pairs).alias("_m"))
    return named.select("section", "region", "entity", "_m.measure", "_m.value")


def insight_report(
    entity_gold: DataFrame,
    group_gold: DataFrame,
    year: int = REPORT_YEAR,
    start: int = START_YEAR,
    end: int = END_YEAR,
    k: int = TOP_K,
    panel: Panel = CARBON_PANEL,
) -> InsightReport:
    """Leaders, regional change, coverage and counter-trend entities over the gold tables."""
    return InsightReport(
        leaders=group_leaders(entity_gold, year, panel),
        regional_change=group_change(group_gold, start, end, panel),
        coverage=group_coverage(group_gold, year, panel),
        counter_trend=counter_trend(entity_gold, group_gold, start, end, k, False, panel),
    )


def map_values(
    entity_gold: DataFrame, q: float | None = CAP_QUANTILE, panel: Panel = CARBON_PANEL
) -> DataFrame:
    """Per entity row: intensity and its colour value, clipped to ``[0, P]`` with ``P`` the
    period's ``q`` quantile; with ``q=None`` the colour value is the intensity itself.

    The quantile table has one row per period, bounded by the accepted period range, so it is
    broadcast to the entity rows.
    """
    i = panel.mean_of(panel.intensity)
    base = entity_gold.select(panel.period, panel.key, panel.label, panel.group, i)
    if q is None:
        return base.withColumn("color_value", F.col(i))
    caps = period_quantile(entity_gold, panel.period, i, q, "_cap")
    clipped = F.when(F.col(i).isNotNull(), F.greatest(F.lit(0.0), F.least(F.col(i), F.col("_cap"))))
    return (
        base.join(F.broadcast(caps), panel.period, "left")
        .withColumn("color_value", clipped)
        .drop("_cap")
    )


def top_intensity_by_period(entity_gold: DataFrame, k: int = TOP_K, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Per period, the ``k`` entity rows with the highest intensity, ranked 1..k (ties by key,
    label, group)."""
    i = panel.mean_of(panel.intensity)
    order = [
        F.col(i).desc_nulls_last(),
        F.col(panel.key).asc_nulls_last(),
        F.col(panel.label).asc_nulls_last(),
        F.col(panel.group).asc_nulls_last(),
    ]
    top = top_k_per_group(entity_gold, [panel.period], order, k)
    return top.select(panel.period, "rank", panel.label, panel.key, panel.group, i)


def group_trend_lines(group_gold: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Intensity by period, one series per group, whichever of its usual names the table gives it."""
    measure = pick_measure(group_gold, [panel.mean_of(panel.intensity), panel.intensity, "co2"])
    return group_gold.select(panel.group, panel.period, measure)


def paired_series(group_gold: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Both means side by side per group and period, each in its own unit."""
    return group_gold.select(
        panel.group, panel.period, panel.mean_of(panel.wealth), panel.mean_of(panel.intensity)
    )


def entity_trajectories(entity_gold: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """The (GDP, intensity) point of every series and period."""
    return entity_gold.select(
        *panel.series, panel.period, panel.mean_of(panel.wealth), panel.mean_of(panel.intensity)
    )


@dataclass
class Dashboard:
    """Every number the dashboard shows, for all periods and groups at once."""

    years: DataFrame
    regions: DataFrame
    kpis: DataFrame
    p95: DataFrame
    map_values: DataFrame
    top10: DataFrame
    trend_lines: DataFrame
    base100: DataFrame

    def as_long(self, panel: Panel = CARBON_PANEL) -> DataFrame:
        """The per-year and per-region numbers in one long frame:
        ``panel_name``, ``year``, ``region``, ``item``, ``value``."""
        i = panel.mean_of(panel.intensity)
        kpi_long = self.kpis.unpivot(
            [panel.period],
            [f"mean_{panel.intensity}", "countries", f"mean_{panel.wealth}"],
            "item",
            "value",
        ).select(
            F.lit("kpi").alias("panel_name"),
            panel.period,
            F.lit(None).cast("string").alias(panel.group),
            "item",
            F.col("value").cast("double").alias("value"),
        )
        p95 = self.p95.select(
            F.lit("p95").alias("panel_name"),
            panel.period,
            F.lit(None).cast("string").alias(panel.group),
            F.lit(f"p95_{panel.intensity}").alias("item"),
            F.col(f"p95_{panel.intensity}").alias("value"),
        )
        top = self.top10.select(
            F.lit("top10").alias("panel_name"),
            panel.period,
            panel.group,
            F.concat_ws(":", F.col("rank").cast("string"), F.col(panel.key)).alias("item"),
            F.col(i).alias("value"),
        )
        trend = self.trend_lines.select(
            F.lit("trend").alias("panel_name"),
            panel.period,
            panel.group,
            F.lit(i).alias("item"),
            F.col(i).alias("value"),
        )
        index = self.base100.select(
            F.lit("base100").alias("panel_name"),
            panel.period,
            panel.group,
            F.col("indicator").alias("item"),
            "value",
        )
        shown = F.array(
            *(F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in (i, "color_value"))
        )
        colours = self.map_values.select("*", F.explode(shown).alias("_shown")).select(
            F.lit("map").alias("panel_name"),
            panel.period,
            panel.group,
            F.concat_ws(":", "_shown.name", panel.key, panel.label).alias("item"),
            "_shown.value",
        )
        parts = [p95, top, trend, index, colours]
        return reduce(DataFrame.unionByName, parts, kpi_long)


def dashboard(entity_gold: DataFrame, trends_gold: DataFrame, panel: Panel = CARBON_PANEL) -> Dashboard:
    """All dashboard datasets from the entity gold table and the trends gold table."""
    i = panel.mean_of(panel.intensity)
    return Dashboard(
        years=entity_gold.select(panel.period).distinct(),
        regions=trends_gold.select(panel.group).distinct(),
        kpis=period_kpis(entity_gold, panel),
        p95=period_quantile(entity_gold, panel.period, i, CAP_QUANTILE, f"p95_{panel.intensity}"),
        map_values=map_values(entity_gold, CAP_QUANTILE, panel),
        top10=top_intensity_by_period(entity_gold, TOP_K, panel),
        trend_lines=group_trend_lines(trends_gold, panel),
        base100=group_base100_long(trends_gold, panel),
    )
