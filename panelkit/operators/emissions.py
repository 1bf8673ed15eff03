"""Total emissions beside the panel: intensity from totals, regional sums, and what drives change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.arithmetic import pct_gap, pct_growth, pct_reduction, safe_ratio
from panelkit.operators.areas import SUB_NATIONAL_CODE, area_code
from panelkit.spec import CARBON_PANEL, Panel

KG_PER_TONNE = 1000
UNIT_FACTOR = 1000.0  # between the units that deliveries mix up
COUNTRY_CODE = r"^[A-Z]{3}\z"


def latest_records(records: DataFrame, value: str) -> DataFrame:
    """The value of the latest record (greatest ``record_id``) of each code and year, null or not.

    Records without a code or year are ignored.
    """
    known = records.where(F.col("code").isNotNull() & F.col("year").isNotNull())
    return known.groupBy("code", "year").agg(F.max_by(value, "record_id").alias(value))


def area_emissions(
    current: DataFrame,
    emissions: DataFrame,
    population: DataFrame,
    panel: Panel = CARBON_PANEL,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Emissions, GDP and the intensity computed from them for each current cell of the panel.

    Cells need a finite emissions figure and a population above 0. ``keep`` names further columns of
    ``current`` to carry along.
    """
    tonnes = latest_records(emissions, "emissions_t").where(F.abs("emissions_t") < float("inf"))
    persons = latest_records(population, "population").where("population > 0")
    records = tonnes.join(persons, ["code", "year"]).toDF(panel.key, panel.period, "emissions_t", "population")
    joined = (
        current.join(records, [panel.key, panel.period])
        .withColumn("gdp_total", F.col(panel.wealth) * F.col("population"))
        .withColumn("_computed", safe_ratio(F.col("emissions_t") * KG_PER_TONNE, "gdp_total"))
    )
    return joined.select(
        panel.key,
        "emissions_t",
        "population",
        panel.wealth,
        "gdp_total",
        F.col("_computed").alias(panel.intensity),
        F.col(panel.intensity).alias(f"reported_{panel.intensity}"),
        pct_gap("_computed", panel.intensity).alias("deviation_pct"),
        *keep,
        panel.period,
    )


def group_emissions(areas: DataFrame, labels: str, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Sums over the countries of each group and period, and the group's own intensity.

    ``labels`` is the column with each code's array of groups; a code with two counts in both. Only
    three-letter codes are countries: sub-national areas are part of their country's figures.
    """
    paired = areas.where(F.col(panel.key).rlike(COUNTRY_CODE)).withColumn(panel.group, F.explode(labels))
    totals = paired.groupBy(panel.period, panel.group).agg(
        F.sum("emissions_t").alias("total_emissions_t"),
        F.sum("gdp_total").alias("total_gdp"),
        F.sum("population").alias("total_population"),
        F.count("*").alias("countries_count"),  # a code has one row per period and group
    )
    return totals.select(
        panel.group,
        "total_emissions_t",
        "total_gdp",
        "total_population",
        safe_ratio(F.col("total_emissions_t") * KG_PER_TONNE, "total_gdp").alias(panel.intensity),
        "countries_count",
        panel.period,
    )


def _endpoints(areas: DataFrame, start: int, end: int, columns: list[str], panel: Panel) -> DataFrame:
    """``{column}_0`` and ``{column}_1`` of each code: its values at the start and at the end."""
    values = [
        F.max(F.when(F.col(panel.period) == year, F.col(c))).alias(f"{c}_{i}")
        for i, year in enumerate((start, end))
        for c in columns
    ]
    return areas.where(F.col(panel.period).isin(start, end)).groupBy(panel.key).agg(*values)


def footprint_decoupling(areas: DataFrame, start: int, end: int, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Per code: how far total emissions fell and GDP per capita grew, and whether both did."""
    ends = _endpoints(areas, start, end, ["emissions_t", panel.wealth], panel)
    reduction = F.when(F.col("emissions_t_0") > 0, pct_reduction("emissions_t_0", "emissions_t_1"))
    changes = ends.select(
        panel.key,
        reduction.alias("emissions_reduction_pct"),
        pct_growth(f"{panel.wealth}_0", f"{panel.wealth}_1").alias("gdp_growth_pct"),
    )
    fell, grew = F.col("emissions_reduction_pct"), F.col("gdp_growth_pct")
    return changes.withColumn("is_decoupled", F.when(fell.isNotNull() & grew.isNotNull(), (fell > 0) & (grew > 0)))


def emissions_drivers(areas: DataFrame, start: int, end: int, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Split each code's change in emissions into effects of population, GDP per capita and intensity.

    Emissions are the product of the three, so with the logarithmic mean of both years' emissions as
    the common weight the effects add up to the change. Codes need positive figures in both years.
    """
    ends = _endpoints(areas, start, end, ["emissions_t", "population", panel.wealth], panel)
    e0, e1 = F.col("emissions_t_0"), F.col("emissions_t_1")
    g0, g1 = F.col(f"{panel.wealth}_0"), F.col(f"{panel.wealth}_1")
    usable = ends.where((e0 > 0) & (e1 > 0) & (g0 > 0) & (g1 > 0))
    relative = (e1 - e0) / e0
    weight = F.when(relative == 0, e0).otherwise((e1 - e0) / F.log1p(relative))

    def growth(before: Column, after: Column) -> Column:
        return F.log(after / before)

    people, wealth = growth(F.col("population_0"), F.col("population_1")), growth(g0, g1)
    return usable.select(
        panel.key,
        (e1 - e0).alias("emissions_change_t"),
        (weight * people).alias("population_effect_t"),
        (weight * wealth).alias("gdp_effect_t"),
        (weight * (growth(e0, e1) - people - wealth)).alias("intensity_effect_t"),
    )


def clean_emissions(records: DataFrame) -> DataFrame:
    """One figure per area and year in one unit, from records that mix tonnes with kilotonnes and the like.

    The latest record of an area and year counts, whatever the spelling of its code; areas and years whose
    figure is null or not finite are left out. Figures are scaled by the power of 1000 that brings them
    closest to the area's median size. ``unit_corrected`` tells where that changed one.
    """
    spelled = records.select("record_id", area_code("code").alias("code"), "year", "emissions_t")
    figures = latest_records(spelled, "emissions_t").where(F.abs("emissions_t") < float("inf"))
    size = F.abs("emissions_t")
    typical = figures.groupBy("code").agg(F.median(F.when(size > 0, size)).alias("typical"))
    steps = F.log(F.col("typical") / size) / F.log(F.lit(UNIT_FACTOR))
    nearest = F.signum(steps) * F.ceil(F.abs(steps) - 0.5)  # halves go towards no change
    power = F.when(size > 0, nearest).otherwise(0.0)
    return (
        figures.join(typical, "code")
        .withColumn("power", power)
        .select(
            F.col("code").alias("area_code"),
            "year",
            F.col("emissions_t").alias("delivered_t"),
            (F.col("emissions_t") * F.pow(F.lit(UNIT_FACTOR), "power")).alias("emissions_t"),
            (F.col("power") != 0).alias("unit_corrected"),
        )
    )


def reconciled_emissions(clean: DataFrame) -> DataFrame:
    """Sub-national figures adjusted so that they add up to their country's in every year.

    The difference is shared out by size, so areas that take up more than they emit are adjusted in the
    right direction as well. ``reconciled_t`` is null where the country has no figure or all its areas are 0.
    """
    code, tonnes = F.col("area_code"), F.col("emissions_t")
    is_part = code.rlike(SUB_NATIONAL_CODE)
    family = clean.where(is_part | code.rlike(COUNTRY_CODE)).select(
        "area_code",
        "year",
        F.substring(code, 1, 3).alias("country_code"),
        "emissions_t",
        F.when(is_part, tonnes).alias("part_t"),
        F.when(~is_part, tonnes).alias("country_t"),
    )
    # A country has at most ten thousand codes for its areas, and each has one figure a year.
    country = Window.partitionBy("country_code", "year")
    total, parts, sizes = (F.sum(c).over(country) for c in ("country_t", "part_t", F.abs("part_t")))
    adjusted = tonnes + (total - parts) * safe_ratio(F.abs("part_t"), sizes)
    return (
        family.withColumn("reconciled_t", adjusted)
        .where("part_t is not null")
        .select("area_code", "year", "country_code", "emissions_t", "reconciled_t")
    )
