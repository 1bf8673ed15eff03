"""Queries whose output is not fixed row for row: the insight report and dashboard agree with
the individual queries, and the approximate queries stay within their stated bounds."""

from __future__ import annotations

import math

import pytest

from panelkit import catalog
from panelkit import expected_sql as ref
from panelkit.plans import reports
from panelkit.plans.layers import PanelLayers
from panelkit.sources.tables import Landed
from tests.conftest import assert_same_rows, duck, spark_rows


@pytest.fixture(scope="module")
def layers(spark, medium):
    return PanelLayers(Landed.load(spark, medium))


def test_insight_report_sections_match_queries(spark, medium, layers):
    report = reports.insight_report(layers.country_gold(), layers.region_gold())
    assert_same_rows(spark_rows(report.leaders), spark_rows(catalog.region_leaders(spark, medium)))
    assert_same_rows(spark_rows(report.regional_change), spark_rows(catalog.region_change(spark, medium)))
    assert_same_rows(spark_rows(report.coverage), spark_rows(catalog.region_coverage(spark, medium)))
    assert_same_rows(spark_rows(report.counter_trend), spark_rows(catalog.counter_trend_countries(spark, medium)))
    long = catalog.insight_report(spark, medium)
    sections = {r.section: r["count"] for r in long.groupBy("section").count().collect()}
    assert sections["leaders"] == 2 * report.leaders.count()
    assert sections["regional_change"] == 2 * report.regional_change.count()
    assert sections["counter_trend"] == 2 * report.counter_trend.count()
    wealth = {r.region: r.value for r in long.where("measure = 'avg_gdp_per_capita'").collect()}
    assert wealth == pytest.approx({r.region: r.avg_gdp_per_capita for r in report.leaders.collect()})


def test_dashboard_numbers_match_queries(spark, medium):
    board = catalog.dashboard_refresh(spark, medium)
    kpis = {
        (r.year, r.item): r.value
        for r in board.where("panel_name = 'kpi'").collect()
    }
    for r in catalog.year_kpis(spark, medium).collect():
        assert kpis[(r.year, "mean_carbon_intensity")] == pytest.approx(r.mean_carbon_intensity)
        assert kpis[(r.year, "countries")] == r.countries
    p95 = {r.year: r.value for r in board.where("panel_name = 'p95'").collect()}
    for r in catalog.year_p95_intensity(spark, medium).collect():
        assert p95[r.year] == pytest.approx(r.p95_carbon_intensity)
    top = board.where("panel_name = 'top10'").count()
    assert top == catalog.top10_intensity_by_year(spark, medium).count()
    colours = sorted(r.value for r in board.where("panel_name = 'map' and item like 'color_value%'").collect())
    assert colours == pytest.approx(sorted(r.color_value for r in catalog.map_values(spark, medium).collect()))
    index = board.where("panel_name = 'base100'").count()
    assert index == catalog.region_base100_index(spark, medium).count()


def test_approx_p95_rank_bound(spark, medium):
    approx = {r.year: (r.p95_approx, r.n_rows) for r in catalog.approx_year_p95_intensity(spark, medium).collect()}
    gold = duck(medium).execute(f"WITH {ref.GOLD} SELECT year, avg_carbon_intensity FROM country_gold").fetchall()
    by_year: dict[int, list[float]] = {}
    for y, v in gold:
        by_year.setdefault(y, []).append(v)
    assert set(approx) == set(by_year)
    for y, values in by_year.items():
        values.sort()
        p, n = approx[y]
        assert n == len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == p]
        assert any(abs(r - 0.95 * n) <= 0.001 * n + 1 for r in ranks), (y, p, n, ranks)


def test_approx_region_counts_bound(spark, medium):
    got = {
        (r.year, r.region): (r.approx_countries, r.rows)
        for r in catalog.approx_region_entity_counts(spark, medium).collect()
    }
    exact = duck(medium).execute(
        f"WITH {ref.GOLD} SELECT year, region, count(DISTINCT iso_code), count(*) FROM paired GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for y, region, c, n in exact:
        a, rows = got[(y, region)]
        assert rows == n
        assert a == c if c <= 10 else math.isclose(a, c, rel_tol=0.10)
