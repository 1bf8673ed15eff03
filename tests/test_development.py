"""Forecasts, development paths and the area history against hand-made and brute-force values."""

from __future__ import annotations

import math
from statistics import median

import numpy as np

from panelkit import catalog
from panelkit.operators.development import development_paths, intensity_forecast

CELLS = "iso_code string, year int, carbon_intensity double, gdp_per_capita double"


def test_forecast_continues_the_trend_and_never_looks_ahead(spark):
    halving = [("AAA", 2020 - i, 0.5 * 2.0**i, 1.0) for i in range(4)]
    others = [("BBB", 1970, 0.3, 1.0), ("CCC", 2019, 0.0, 1.0), ("CCC", 2020, 0.0, 1.0), ("DDD", 2021, 9.0, 1.0)]
    extreme = [("EEE", 2019, 1e-300, 1.0), ("EEE", 2020, 1e300, 1.0)]
    rows = halving + others + extreme

    def forecast(more):
        df = intensity_forecast(spark.createDataFrame(rows + more, CELLS), 2020, 3)
        return {(r[0], r[1]): tuple(r)[2:] for r in df.collect()}

    got = forecast([])
    assert {code for code, _ in got} == {"AAA", "BBB", "CCC", "EEE"} and len(got) == 12
    assert math.isclose(got["AAA", 2022][0], 0.125) and got["AAA", 2022][1:] == (0.5, None)
    assert got["BBB", 2023] == (0.3, 0.3, None)
    assert got["CCC", 2021] == (0.0, 0.0, None)
    assert all(math.isfinite(values[0]) for values in got.values())
    later = forecast([("AAA", 2021, 77.0, 1.0)])
    assert later["AAA", 2021][2] == 77.0
    assert all(math.isclose(later[place][0], got[place][0]) and later[place][1] == got[place][1] for place in got)


def test_forecast_beats_the_last_value(spark, medium):
    rows = [r for r in catalog.intensity_forecast(spark, medium).collect() if r["actual_carbon_intensity"] is not None]
    errors = [abs(r["predicted_carbon_intensity"] - r["actual_carbon_intensity"]) for r in rows]
    repeated = [abs(r["last_carbon_intensity"] - r["actual_carbon_intensity"]) for r in rows]
    assert median(errors) < median(repeated)


def _share_at_nearest_mean(rows) -> float:
    points = np.array([r[1:3] for r in rows])
    points = points / np.where(points.std(axis=0) > 0, points.std(axis=0), 1)
    own = np.array([r[3] for r in rows])
    numbers = np.unique(own)
    means = np.array([points[own == n].mean(axis=0) for n in numbers])
    distance = np.linalg.norm(points[:, None] - means, axis=2)
    return float(np.mean(distance[np.arange(len(own)), np.searchsorted(numbers, own)] <= distance.min(axis=1) + 1e-9))


def test_paths_are_grouped_around_their_means(spark, medium):
    rows = sorted(catalog.development_path_clusters(spark, medium).collect())
    assert {r["cluster"] for r in rows} == {1, 2, 3, 4}
    assert _share_at_nearest_mean(rows) >= 0.99
    assert sorted(catalog.development_path_clusters(spark, medium).collect()) == rows


def test_paths_do_not_depend_on_partitions(spark):
    # Made-up changes without clear groups, so that another start would end elsewhere.
    ends = ["exp(1.3 * rand(5)) AS carbon_intensity", "exp(2 * rand(6)) AS gdp_per_capita"]
    cells = spark.range(800).selectExpr("concat('A', id) AS iso_code", "2023 AS year", *ends)
    starts = cells.selectExpr("iso_code", "1990 AS year", "1.0D AS carbon_intensity", "1.0D AS gdp_per_capita")
    rows = spark.createDataFrame(cells.union(starts).collect(), CELLS)
    groups = [sorted(development_paths(rows.repartition(n), 1990, 2023, 4).collect()) for n in (1, 3, 7)]
    assert groups[0] == groups[1] == groups[2]


def test_few_different_paths_get_a_cluster_each(spark):
    def cells(code, growth):
        return [(code, 1990, 1.0, 1.0), (code, 2023, 1.0, growth)]

    rows = [c for i, g in enumerate([1.0, 1.0, 1.001, 90.0, 90.0]) for c in cells(f"A{i}", g)]
    rows += [("ZERO", 1990, 0.0, 1.0), ("ZERO", 2023, 1.0, 1.0), ("ONCE", 1990, 1.0, 1.0)]
    got = {r[0]: r[3] for r in development_paths(spark.createDataFrame(rows, CELLS), 1990, 2023, 4).collect()}
    assert got == {"A0": 1, "A1": 1, "A2": 2, "A3": 3, "A4": 3}
    assert development_paths(spark.createDataFrame([], CELLS), 1990, 2023, 4).collect() == []
