"""Properties: results do not depend on row order or partitioning; indices start at 100;
backfill keeps single-label codes' rows; plans keep to built-in, partitioned operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelkit import catalog
from panelkit.operators import change
from panelkit.plans.layers import PanelLayers
from panelkit.sources.tables import Landed, scan_partitioned
from panelkit.plans.layers import LayerPaths
from panelkit.plans import jobs
from panelkit.session import fresh_dir
from tests.conftest import assert_same_rows, spark_rows


def _shuffled(spark, root, parts):
    landed = Landed.load(spark, root)
    area = landed.area_reports.repartition(parts).orderBy(F.rand(7))
    return PanelLayers(Landed(area, landed.release_files, landed.releases))


@pytest.mark.parametrize("parts", [1, 13])
def test_gold_independent_of_order_and_partitions(spark, odd, parts):
    base = PanelLayers(Landed.load(spark, odd))
    shuffled = _shuffled(spark, odd, parts)
    assert_same_rows(spark_rows(shuffled.region_gold()), spark_rows(base.region_gold()))
    assert_same_rows(spark_rows(shuffled.country_gold()), spark_rows(base.country_gold()))


def test_entity_index_starts_at_100(spark, odd):
    country = PanelLayers(Landed.load(spark, odd)).country_gold()
    idx = change.entity_base100(country)
    first = idx.groupBy("country", "iso_code", "region").agg(F.min_by("gdp_per_capita_index", "year").alias("v"))
    values = [r.v for r in first.collect()]
    assert all(v is None or v == pytest.approx(100.0) for v in values)


def test_backfill_keeps_rows_of_single_label_codes(spark, odd):
    layers = PanelLayers(Landed.load(spark, odd))
    silver, lookup = layers.silver(), layers.lookup()
    single = lookup.groupBy("iso_code").count().where("count = 1").select("iso_code")
    backfilled = layers.backfilled().join(single, "iso_code", "left_semi").count()
    assert backfilled == silver.join(single, "iso_code", "left_semi").count()


def test_quarantine_plus_silver_is_every_row(spark, odd):
    layers = PanelLayers(Landed.load(spark, odd))
    assert layers.quarantine().count() + layers.silver().count() == layers.landed.area_reports.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["region_leaders", "counter_trend_countries", "efficiency_ranking", "current_panel",
     "release_change_counts", "map_values", "year_over_year_change", "release_lateness"],
)
def test_plans_use_no_python_or_cartesian_product(spark, small, name):
    plan = _plan(getattr(catalog, name)(spark, small))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name}: {banned}"


def test_year_filter_prunes_partitions(spark, small):
    paths = LayerPaths(fresh_dir(spark, "layers"))
    jobs.build_gold_from(spark, PanelLayers(Landed.load(spark, small)).silver(), paths)
    df = scan_partitioned(spark, paths.gold_country, periods=[2020])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "2020" in plan
    assert {r.year for r in df.select("year").distinct().collect()} <= {2020}


def test_stored_cube_matches_lazy(spark, odd):
    landed = Landed.load(spark, odd)
    lazy = PanelLayers(landed, store_cube=False)
    stored = PanelLayers(landed, store_cube=True)
    assert_same_rows(spark_rows(stored.country_gold()), spark_rows(lazy.country_gold()))
    assert_same_rows(spark_rows(stored.region_gold()), spark_rows(lazy.region_gold()))
    assert_same_rows(spark_rows(stored.backfilled()), spark_rows(lazy.backfilled()))


@pytest.mark.parametrize("name", ["build_region_gold_rows", "region_change", "efficiency_ranking", "quarantine_reason_counts"])
def test_same_results_without_ansi_mode(spark, odd, name):
    from panelkit import expected_sql as ref
    from tests.conftest import duck

    sql = {
        "build_region_gold_rows": ref.BUILD_REGION_GOLD,
        "region_change": ref.REGION_CHANGE,
        "efficiency_ranking": ref.EFFICIENCY_RANKING,
        "quarantine_reason_counts": ref.QUARANTINE_REASON_COUNTS,
    }[name]
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        rows = spark_rows(getattr(catalog, name)(spark, odd))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert_same_rows(rows, duck(odd).execute(sql).fetchall())
