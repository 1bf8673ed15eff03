"""Aggregates over the silver panel and the gold tables.

The gold tables are means over silver rows paired with their labels. Rather than joining every
silver row to the label lookup and averaging afterwards, silver is first reduced to a *cube* of
sums and counts per ``(period, label, key, group)``. Given a number of tasks, the rows are dealt by
all four columns before they are summed, so a code that carries a large share of all rows (an
aggregate re-sent by every release) is spread over the tasks by its periods, and a task needs
memory for its own cells only, however many lines one scan task reads. Without it each task sums
the rows it reads before they are shuffled.
Everything after works on the cube, whose size is bounded by codes x periods x names, not by
the number of deliveries; a code's labels are collected by a window over its few cube rows. Means computed as ``sum / count`` from the cube equal the means over
the paired rows, repeated rows counting each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.labels import labelled
from panelkit.operators.order_stats import interpolated_quantile
from panelkit.spec import CARBON_PANEL, Panel


def _sum(m: str) -> str:
    return f"_sum_{m}"


def panel_cube(silver: DataFrame, panel: Panel = CARBON_PANEL, tasks: int | None = None) -> DataFrame:
    """Sums of each measure and row counts per ``(period, label, key, group)`` of silver.

    With ``tasks`` the rows are dealt among so many tasks before they are summed.
    """
    cell = [panel.period, panel.label, panel.key, panel.group]
    aggs = [F.sum(m).alias(_sum(m)) for m in panel.measure_names]
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    if tasks is not None:
        silver = silver.repartition(tasks, *cell)
    return silver.groupBy(*cell).agg(*aggs)


def lookup_from_cube(cube: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """The label lookup (distinct labelled ``(key, group)``) read off the cube."""
    return labelled(cube, panel).select(panel.key, panel.group).distinct()


def _merge_sums(panel: Panel) -> list[Column]:
    aggs = [F.sum(_sum(m)).alias(_sum(m)) for m in panel.measure_names]
    aggs.append(F.sum("_rows").alias("_rows"))
    return aggs


def _means(panel: Panel) -> list[Column]:
    return [(F.col(_sum(m)) / F.col("_rows")).alias(panel.mean_of(m)) for m in panel.measure_names]


def cube_with_labels(cube: DataFrame, panel: Panel = CARBON_PANEL, tasks: int | None = None) -> DataFrame:
    """Add ``_labels``: the sorted distinct labels of each row's key, over all its cube rows.

    A window partitioned by the key over the cube: a key has one cube row per period, name and
    group, so a partition is bounded by the number of periods times a few names and labels, not
    by deliveries. Aggregates on ``(period, label, key)`` that follow reuse the key partitioning,
    so labelling costs one shuffle of cube rows and no scan of the landed table. One task sorts and
    aggregates its keys' rows, and keeps them in memory for it; ``tasks`` sets among how many they are dealt.
    """
    if tasks is not None:
        cube = cube.repartition(tasks, panel.key)
    labelled_group = F.when(F.col(panel.group) != F.lit(panel.unknown_group), F.col(panel.group))
    labels = F.array_sort(F.collect_set(labelled_group).over(Window.partitionBy(panel.key)))
    return cube.withColumn("_labels", labels)


def entity_period_means(
    silver: DataFrame, panel: Panel = CARBON_PANEL, lookup: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """The entity gold table: mean of each measure per ``(period, label, key, group)``.

    Every silver row of a code is paired with each label of that code (its own group is
    discarded); codes never labelled vanish. Without ``lookup`` the labels are the code's own
    labels in ``silver``. Columns: label, key, group, the measure means, period. Rows and codes are
    dealt among ``tasks``.
    """
    return entity_means_from_cube(panel_cube(silver, panel, tasks), lookup, panel, tasks)


def entity_means_from_cube(
    cube: DataFrame, lookup: DataFrame | None = None, panel: Panel = CARBON_PANEL, tasks: int | None = None
) -> DataFrame:
    """:func:`entity_period_means` from an already built cube (and optionally a lookup).

    Without a lookup, ``tasks`` is passed on to :func:`cube_with_labels`.
    """
    if lookup is not None:
        per_entity = cube.groupBy(panel.period, panel.label, panel.key).agg(*_merge_sums(panel))
        paired = per_entity.join(lookup, panel.key, "inner")
    else:
        # A key's labels are the same on all its rows, so grouping by them adds no groups and
        # keeps a hash aggregate (an array in an aggregation buffer would force a sort).
        per_entity = cube_with_labels(cube, panel, tasks).groupBy(
            panel.period, panel.label, panel.key, "_labels"
        ).agg(*_merge_sums(panel))
        paired = per_entity.select("*", F.explode("_labels").alias(panel.group))
    return paired.select(panel.label, panel.key, panel.group, *_means(panel), panel.period)


def group_period_means(
    silver: DataFrame, panel: Panel = CARBON_PANEL, lookup: DataFrame | None = None
) -> DataFrame:
    """The group gold table: mean of each measure and distinct keys per ``(period, group)``.

    Means run over all paired silver rows (repeats counting), not over entity means. After the
    cube is merged to one row per ``(period, key)`` and paired with the key's labels, each row is
    one distinct key of its group, so the distinct count is a plain count and needs no second
    shuffle. Columns: group, the measure means, ``countries_count``, period.
    """
    return group_means_from_cube(panel_cube(silver, panel), lookup, panel)


def group_means_from_cube(
    cube: DataFrame, lookup: DataFrame | None = None, panel: Panel = CARBON_PANEL, tasks: int | None = None
) -> DataFrame:
    """:func:`group_period_means` from an already built cube (and optionally a lookup).

    Without a lookup, ``tasks`` is passed on to :func:`cube_with_labels`.
    """
    if lookup is not None:
        per_key = cube.groupBy(panel.period, panel.key).agg(*_merge_sums(panel))
        paired = per_key.join(lookup, panel.key, "inner")
    else:
        per_key = cube_with_labels(cube, panel, tasks).groupBy(panel.period, panel.key, "_labels").agg(
            *_merge_sums(panel)
        )
        paired = per_key.select("*", F.explode("_labels").alias(panel.group))
    merged = paired.groupBy(panel.period, panel.group).agg(
        *_merge_sums(panel), F.count(F.lit(1)).alias("countries_count")
    )
    return merged.select(panel.group, *_means(panel), "countries_count", panel.period)


def period_kpis(entity_gold: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Per period: plain means of the entity means and the number of entity rows."""
    return entity_gold.groupBy(panel.period).agg(
        F.avg(panel.mean_of(panel.intensity)).alias(f"mean_{panel.intensity}"),
        F.count(F.lit(1)).alias("countries"),
        F.avg(panel.mean_of(panel.wealth)).alias(f"mean_{panel.wealth}"),
    )


def period_quantile(
    df: DataFrame, period: str, measure: str, q: float = 0.95, name: str | None = None
) -> DataFrame:
    """Exact ``q`` quantile of ``measure`` per period, linearly interpolated between ranks.

    Computed from counts per distinct value (see :func:`interpolated_quantile`) rather than
    ``percentile``, whose final merge holds every distinct value of a period in one task.
    """
    return interpolated_quantile(df, period, measure, q, name or f"p{int(q * 100)}_{measure}")


def approx_period_quantile(
    df: DataFrame, period: str, measure: str, q: float = 0.95, accuracy: int = 10000
) -> DataFrame:
    """Approximate ``q`` quantile per period (rank error at most ``n / accuracy``) and ``n``.

    A mergeable sketch of fixed size per period and task; no period's values are gathered.
    """
    return df.groupBy(period).agg(
        F.percentile_approx(measure, q, accuracy).alias("p95_approx"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_group_keys(cube: DataFrame, panel: Panel = CARBON_PANEL, lg_config_k: int = 12) -> DataFrame:
    """Per ``(period, group)`` of the backfilled rows: sketch-estimated distinct keys and the
    exact number of backfilled rows, computed from the cube (each key's rows under each of its
    labels) instead of from the row-level backfill."""
    per_key = cube_with_labels(cube, panel).groupBy(panel.period, panel.key, "_labels").agg(
        F.sum("_rows").alias("_rows")
    )
    paired = per_key.select(panel.period, panel.key, "_rows", F.explode("_labels").alias(panel.group))
    return paired.groupBy(panel.period, panel.group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(panel.key, lg_config_k)).alias("approx_countries"),
        F.sum("_rows").alias("rows"),
    )


def decade_means(
    gold: DataFrame, panel: Panel = CARBON_PANEL, width: int = 10, by: list[str] | None = None
) -> DataFrame:
    """Per series (``by``, default the group) and decade: plain means of the yearly means, and
    the number of yearly rows."""
    decade = (F.floor(F.col(panel.period) / width) * width).cast("int")
    return (
        gold.withColumn("decade", decade)
        .groupBy(*(by or [panel.group]), "decade")
        .agg(
            F.avg(panel.mean_of(panel.intensity)).alias(f"mean_{panel.intensity}"),
            F.avg(panel.mean_of(panel.wealth)).alias(f"mean_{panel.wealth}"),
            F.count(F.lit(1)).alias("years"),
        )
    )


def decade_change(decades: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Per group and decade with an earlier decade: the previous decade present and the percent
    change of both decade means since it (intensity as a reduction, GDP as growth; null when the
    earlier mean is 0). A window per group over its decades, a handful of rows."""
    i, g = f"mean_{panel.intensity}", f"mean_{panel.wealth}"
    w = Window.partitionBy(panel.group).orderBy("decade")
    prev = decades.select(
        panel.group,
        "decade",
        i,
        g,
        F.lag("decade").over(w).alias("prev_decade"),
        F.lag(i).over(w).alias("_pi"),
        F.lag(g).over(w).alias("_pg"),
    )
    return prev.where(F.col("prev_decade").isNotNull()).select(
        panel.group,
        "decade",
        "prev_decade",
        F.when(F.col("_pi") != 0, (F.col("_pi") - F.col(i)) / F.col("_pi") * 100).alias("intensity_reduction_pct"),
        F.when(F.col("_pg") != 0, (F.col(g) - F.col("_pg")) / F.col("_pg") * 100).alias("gdp_growth_pct"),
    )


def column_range(df: DataFrame, column: str) -> DataFrame:
    """One row: smallest and largest value of ``column`` (both null on no rows)."""
    return df.agg(F.min(column).alias(f"min_{column}"), F.max(column).alias(f"max_{column}"))


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``data_type`` (Spark's simple name), ``row_count``.

    The row count is one aggregate over the table; names and types come from the schema, so no
    data is sampled or collected.
    """
    fields = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"))
            for f in df.schema.fields
        ]
    )
    return (
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.inline(fields), "row_count")
    )


def entity_coverage(silver: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Per key: first and last period, distinct periods present and missing periods between."""
    per_period = silver.select(panel.key, panel.period).distinct()
    return (
        per_period.groupBy(panel.key)
        .agg(
            F.min(panel.period).alias("first_year"),
            F.max(panel.period).alias("last_year"),
            F.count(F.lit(1)).alias("years"),
        )
        .withColumn(
            "missing_years",
            (F.col("last_year") - F.col("first_year") + 1 - F.col("years")).cast("bigint"),
        )
    )


def cell_repeats(silver: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """``(key, period)`` cells held more than once: row count and distinct intensity values.

    Rows are first counted per ``(key, period, value)``, a partial aggregate, so a cell re-sent
    by many deliveries is reduced before it is shuffled.
    """
    per_value = silver.groupBy(panel.key, panel.period, panel.intensity).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_value.groupBy(panel.key, panel.period)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_values"))
        .where(F.col("rows") > 1)
    )


def duplicate_lines(area_reports: DataFrame, keys: tuple[str, ...] = ("file_id", "line_number")) -> DataFrame:
    """Landed lines present more than once, with their number of copies."""
    return (
        area_reports.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def code_validity(silver: DataFrame, panel: Panel = CARBON_PANEL, pattern: str = "[A-Z]{3}") -> DataFrame:
    """Per distinct key: whether the whole key matches ``pattern`` (three capital letters by
    default; case and white space count), and its silver row count."""
    return (
        silver.groupBy(panel.key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            panel.key,
            F.coalesce(F.col(panel.key).rlike(f"^(?:{pattern})\\z"), F.lit(False)).alias("is_valid"),
            "rows",
        )
    )
