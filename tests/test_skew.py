"""Results stay exact when one code holds most rows: the small table set is extended with many
re-sent copies of one labelled aggregate (made up for the test), and the planner's skew handling
is forced on with tiny thresholds so skewed partitions are split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelkit import catalog
from panelkit import expected_sql as ref
from panelkit.session import fresh_dir
from panelkit.sources.tables import Landed
from tests.conftest import assert_same_rows, duck, spark_rows

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def hot(spark, odd):
    """A copy of the small tables where one code holds most lines."""
    landed = Landed.load(spark, odd)
    world = landed.area_reports.where(F.col("code") == "AGG-WORLD")
    extra = world.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(39)))).select(
        "file_id",
        (F.col("line_number") + (F.col("_copy") + 1) * 100000).alias("line_number"),
        "entity",
        "code",
        "year",
        "carbon_intensity",
        "gdp_per_capita",
        F.when(F.col("_copy") == 0, F.lit("Europe")).otherwise(F.col("world_region")).alias("world_region"),
        "notes",
    )
    root = fresh_dir(spark, "hot").removeprefix("file:")
    landed.area_reports.unionByName(extra).write.parquet(f"{root}/area_reports.parquet")
    landed.release_files.write.parquet(f"{root}/release_files.parquet")
    landed.releases.write.parquet(f"{root}/releases.parquet")
    for name in ("area_emissions", "area_population"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    total = spark.read.parquet(f"{root}/area_reports.parquet")
    share = total.where(F.col("code") == "AGG-WORLD").count() / total.count()
    assert share > 0.5
    return root


@pytest.fixture()
def skew_conf(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


CASES = {
    "backfilled_panel": ref.BACKFILLED_PANEL,
    "build_region_gold_rows": ref.BUILD_REGION_GOLD,
    "build_country_gold_rows": ref.BUILD_COUNTRY_GOLD,
    "region_leaders_all_years": ref.REGION_LEADERS_ALL_YEARS,
    "efficiency_ranking": ref.EFFICIENCY_RANKING,
    "year_p95_intensity": ref.YEAR_P95_INTENSITY,
    "current_panel": ref.CURRENT_PANEL,
    "revision_summary": ref.REVISION_SUMMARY,
    "release_change_counts": ref.RELEASE_CHANGE_COUNTS,
    "panel_repeats": ref.PANEL_REPEATS,
    "entity_coverage": ref.ENTITY_COVERAGE,
    "validate_release_files": ref.VALIDATE_RELEASE_FILES,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_hot_code_results_are_exact(spark, hot, skew_conf, name):
    df = getattr(catalog, name)(spark, hot)
    expected = duck(hot).execute(CASES[name]).fetchall()
    assert_same_rows(spark_rows(df), expected, rel=1e-9, abs_tol=1e-9)
