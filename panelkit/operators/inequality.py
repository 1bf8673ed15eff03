"""How unequal incomes are between countries, and how much of it lies between groups of countries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.spec import CARBON_PANEL, Panel

SMALLEST_INDEX = 1e-12  # what rounding alone can leave


def inequality(countries: DataFrame, population: str, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Gini and Theil index of wealth per period, weighted by ``population``.

    ``countries`` has one row per country and period, with its group, a positive wealth and a positive
    population; windows over a period hold at most one row per country. The Theil index is the sum of a part
    between the groups (everyone at their group's mean) and a part within them.
    """
    period = Window.partitionBy(panel.period)
    poorer = period.orderBy(panel.wealth, panel.key).rowsBetween(Window.unboundedPreceding, -1)
    share, relative = F.col("share"), F.col("relative")
    shares = countries.withColumn("share", F.col(population) / F.sum(population).over(period))
    scaled = shares.select(
        panel.period,
        panel.group,
        "share",
        (F.col(panel.wealth) / F.sum(share * F.col(panel.wealth)).over(period)).alias("relative"),
        F.coalesce(F.sum("share").over(poorer), F.lit(0.0)).alias("below"),
    )
    # The sum over all pairs of countries equals one over the countries in order of wealth.
    groups = scaled.groupBy(panel.period, panel.group).agg(
        F.sum(share * (relative - 1) * (2 * F.col("below") + share - 1)).alias("gini"),
        F.sum(share * relative * F.log("relative")).alias("theil"),
        F.sum("share").alias("share"),
        F.sum(share * relative).alias("income"),
        F.count("*").alias("countries"),
    )
    between = F.sum(F.col("income") * F.log(F.col("income") / F.col("share")))
    totals = groups.groupBy(panel.period).agg(
        F.sum("gini").alias("gini"), F.sum("theil").alias("theil"), between.alias("between"), F.sum("countries").alias("countries")
    )

    def index(value: Column) -> Column:
        return F.when(value > SMALLEST_INDEX, value).otherwise(0.0)

    return totals.select(
        panel.period,
        index(F.col("gini")).alias("gini"),
        index(F.col("theil")).alias("theil"),
        index(F.col("between")).alias("theil_between"),
        index(F.col("theil") - F.col("between")).alias("theil_within"),
        "countries",
    )
