"""Stored layers: round trips, reruns, partial year rewrites, interrupted incremental runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from panelkit import catalog
from panelkit.plans import jobs, layers
from panelkit.plans.layers import LayerPaths, PanelLayers, write_bronze
from panelkit.session import fresh_dir
from panelkit.sources.editions import Editions
from panelkit.sources.tables import Landed, scan_optional, scan_parquet
from tests.conftest import assert_same_rows, spark_rows


def test_bronze_requires_columns(spark, small):
    area = Landed.load(spark, small).area_reports.drop("world_region")
    with pytest.raises(ValueError, match="world_region"):
        write_bronze(area, fresh_dir(spark, "bronze"))


def test_bronze_keeps_rows_and_extra_columns(spark, small):
    area = Landed.load(spark, small).area_reports.withColumn("extra", F.lit("x"))
    path = fresh_dir(spark, "bronze")
    report = write_bronze(area, path)
    stored = scan_parquet(spark, path)
    assert report.rows == area.count() == stored.count()
    assert stored.columns == area.columns


def test_refresh_all_layers_rerun_gives_same_tables(spark, small):
    landed = Landed.load(spark, small)
    paths = LayerPaths(fresh_dir(spark, "layers"))
    first = jobs.refresh_all_layers(spark, landed, paths)
    before = {p: spark_rows(scan_parquet(spark, p)) for p in (paths.silver, paths.gold_country, paths.gold_region)}
    second = jobs.refresh_all_layers(spark, landed, paths)
    assert {k: v.rows for k, v in first.items()} == {k: v.rows for k, v in second.items()}
    for p, rows in before.items():
        assert_same_rows(spark_rows(scan_parquet(spark, p)), rows)
    assert_same_rows(spark_rows(scan_parquet(spark, paths.gold_trends)), before[paths.gold_region])


def test_refresh_stops_at_first_failure(spark, small):
    landed = Landed.load(spark, small)
    broken = Landed(landed.area_reports.drop("code"), landed.release_files, landed.releases)
    paths = LayerPaths(fresh_dir(spark, "layers"))
    with pytest.raises(ValueError, match="code"):
        jobs.refresh_all_layers(spark, broken, paths)
    assert not os.path.exists(paths.silver.removeprefix("file:"))


def test_optional_table(spark, small):
    assert scan_optional(spark, fresh_dir(spark, "missing")) is None
    corrupt = fresh_dir(spark, "corrupt").removeprefix("file:")
    os.makedirs(corrupt)
    with open(os.path.join(corrupt, "part-0.parquet"), "wb") as fh:
        fh.write(b"not parquet at all")
    with pytest.raises(Exception):
        scan_optional(spark, corrupt).count()
    loaded = catalog.load_gold_optional(spark, small)
    assert loaded.columns == ["country", "iso_code", "region", "avg_carbon_intensity", "avg_gdp_per_capita", "year"]


def test_incremental_silver_recovers_from_a_stop(spark, medium):
    landed = Landed.load(spark, medium)
    cutoff = catalog.landing_cutoff(spark, medium)
    target = jobs.IncrementalSilver(fresh_dir(spark, "incremental"))
    jobs.refresh_silver(spark, landed, target, None, cutoff)
    # A run that stops after appending rows, before committing its files.
    new_files = jobs.files_landed(landed.release_files, cutoff, None).select("file_id", "landed_at")
    new_files = new_files.withColumn("run_id", F.lit("stopped"))
    jobs.append_silver_rows(landed, new_files, target, "stopped")
    jobs.refresh_silver(spark, landed, target, cutoff)
    jobs.refresh_silver(spark, landed, target, cutoff)
    expected = spark_rows(PanelLayers(landed).silver())
    assert_same_rows(spark_rows(target.read(spark)), expected)


def test_gold_year_refresh_equals_full_rebuild(spark, medium):
    region = catalog.incremental_gold_refresh(spark, medium)
    full = PanelLayers(Landed.load(spark, medium)).region_gold()
    assert_same_rows(spark_rows(region), spark_rows(full))


def test_rewrite_leaves_other_years(spark, small):
    landed = Landed.load(spark, small)
    cutoff = catalog.landing_cutoff(spark, small)
    silver = PanelLayers(landed).silver()
    from panelkit.operators.aggregates import entity_period_means

    before = entity_period_means(jobs.silver_of_files(silver, landed.release_files, None, cutoff))
    after = entity_period_means(jobs.silver_of_files(silver, landed.release_files, cutoff, None))
    result = catalog.rewrite_gold_years(spark, small)
    new_years = {r.year for r in after.select("year").distinct().collect()}
    kept = before.where(~F.col("year").isin(list(new_years)))
    assert_same_rows(spark_rows(result), spark_rows(after.unionByName(kept)))


def test_current_upsert_is_idempotent_and_order_free(spark, small):
    landed = Landed.load(spark, small)
    rows = PanelLayers(landed).silver_with_release().where(F.col("published_at").isNotNull())
    table = Editions(spark, fresh_dir(spark, "current"))
    # Newer files first, then older ones: a late older release must not win.
    cutoff = catalog.landing_cutoff(spark, small)
    jobs.upsert_current(table, rows.where(F.col("landed_at") > F.lit(cutoff)))
    jobs.upsert_current(table, rows.where(F.col("landed_at") <= F.lit(cutoff)))
    once = spark_rows(table.read().select(*catalog.CURRENT_COLUMNS))
    jobs.upsert_current(table, rows)
    again = spark_rows(table.read().select(*catalog.CURRENT_COLUMNS))
    assert_same_rows(again, once)
    assert_same_rows(once, spark_rows(catalog.current_panel(spark, small)))


def test_file_status_quarantines_rejected_lines(spark, medium):
    landed = Landed.load(spark, medium)
    folder = fresh_dir(spark, "status")
    jobs.write_file_status(landed, f"{folder}/status", f"{folder}/quarantine")
    status = scan_parquet(spark, f"{folder}/status")
    rejected = status.where("status = 'rejected'").select("file_id")
    expected = landed.area_reports.join(rejected, "file_id", "left_semi").count()
    assert scan_parquet(spark, f"{folder}/quarantine").count() == expected > 0


def test_gold_refresh_leaves_untouched_years_alone(spark, medium):
    from panelkit.operators.aggregates import entity_period_means
    from panelkit.plans.layers import write_silver
    from panelkit.sources.sinks import append_partitions, stash

    landed = Landed.load(spark, medium)
    cutoff = catalog.landing_cutoff(spark, medium)
    paths = LayerPaths(fresh_dir(spark, "layers"))
    silver = PanelLayers(landed).silver()
    write_silver(jobs.silver_of_files(silver, landed.release_files, None, cutoff), paths.silver)
    jobs.build_gold_from(spark, scan_parquet(spark, paths.silver), paths)
    root = paths.gold_country.removeprefix("file:")
    before = {d: sorted(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if d.startswith("year=")}
    # A late delivery that covers only the year 2010 of the later files.
    later = jobs.silver_of_files(silver, landed.release_files, cutoff, None)
    new_rows = stash(later.where("year = 2010"), "year_2010")
    append_partitions(new_rows, paths.silver, "year")
    years = jobs.refresh_gold_years(spark, paths.silver, new_rows, paths)
    after = {d: sorted(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if d.startswith("year=")}
    untouched = [d for d in before if int(d.split("=")[1]) not in years]
    assert 2010 in years and untouched
    assert all(before[d] == after[d] for d in untouched)
    full = entity_period_means(scan_parquet(spark, paths.silver))
    assert_same_rows(spark_rows(scan_parquet(spark, paths.gold_country)), spark_rows(full))


def test_gold_refresh_finishes_what_a_stopped_one_began(spark, monkeypatch):
    from panelkit.plans.layers import write_silver
    from panelkit.sources.sinks import append_partitions

    columns = "country string, iso_code string, carbon_intensity double, gdp_per_capita double, region string, year int"
    # Made-up rows: AAA gets its first label in 2001, which brings its row of 2000 into gold.
    old = [("A", "AAA", 1.0, 10.0, "Unknown", 2000), ("B", "BBB", 3.0, 30.0, "Asia", 2000)]
    new = [("A", "AAA", 2.0, 20.0, "Asia", 2001), ("C", "CCC", 9.0, 90.0, "Unknown", 2002)]
    paths = LayerPaths(fresh_dir(spark, "layers"))
    write_silver(spark.createDataFrame(old, columns), paths.silver)
    jobs.build_gold_from(spark, scan_parquet(spark, paths.silver), paths)
    new_rows = spark.createDataFrame(new, columns)
    append_partitions(new_rows, paths.silver, "year")

    write_gold = jobs.write_gold

    def stop_at_region(gold, path, name, panel):
        if name == "gold_region":
            raise InterruptedError("stopped")
        return write_gold(gold, path, name, panel)

    monkeypatch.setattr(jobs, "write_gold", stop_at_region)
    with pytest.raises(InterruptedError):
        jobs.refresh_gold_years(spark, paths.silver, new_rows, paths)
    monkeypatch.undo()
    assert jobs.refresh_gold_years(spark, paths.silver, new_rows, paths) == [2000, 2001]
    assert jobs.refresh_gold_years(spark, paths.silver, new_rows.limit(0), paths) == []
    rebuilt = LayerPaths(fresh_dir(spark, "rebuilt"))
    jobs.build_gold_from(spark, scan_parquet(spark, paths.silver), rebuilt)
    for name in ("gold_country", "gold_region", "gold_trends"):
        stored, full = (scan_parquet(spark, getattr(p, name)) for p in (paths, rebuilt))
        assert_same_rows(spark_rows(stored), spark_rows(full.select(*stored.columns)))


def test_landed_lines_are_not_shuffled_to_meet_their_releases(spark, small):
    files = spark.range(2000).selectExpr("id file_id", "id release_id", "'Entity' header_line", "timestamp_ntz'2020-01-01' landed_at")
    releases = spark.range(2000).selectExpr("id release_id", "timestamp_ntz'2020-01-01' published_at")
    lines = Landed.load(spark, small).area_reports
    plan = PanelLayers(Landed(lines, files, releases)).silver_with_release()._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_codes_are_dealt_to_more_tasks_as_lines_grow(spark, small, monkeypatch):
    monkeypatch.setattr(layers, "LINES_PER_TASK", 100)
    panel = PanelLayers(Landed.load(spark, small))
    assert panel.tasks == -(-panel.landed.area_reports.count() // 100)
    assert f"{panel.tasks}), REPARTITION_BY_NUM" in panel.country_gold()._jdf.queryExecution().executedPlan().toString()


def test_lines_are_dealt_among_tasks_before_they_are_summed(spark, small, monkeypatch):
    monkeypatch.setattr(layers, "LINES_PER_TASK", 100)
    panel = PanelLayers(Landed.load(spark, small))
    plan = panel.cube._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index(f"{panel.tasks}), REPARTITION_BY_NUM")
    assert "HashAggregate" in plan[:exchange] and "HashAggregate" not in plan[exchange:]
