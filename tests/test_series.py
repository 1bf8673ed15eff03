"""Series, inequality, income curve and emissions operators against values worked out by hand."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from panelkit.operators import development, emissions, inequality
from panelkit.plans.reports import group_trend_lines

REPORTED = "area string, year int, carbon_intensity double, gdp_per_capita double"
COUNTRIES = "iso_code string, year int, region string, gdp_per_capita double, population long"
GOLD = "iso_code string, region string, avg_gdp_per_capita double, avg_carbon_intensity double"
RECORDS = "record_id long, code string, year int, emissions_t double"


def test_inequality_of_hand_made_countries(spark):
    rows = [
        ("AAA", 2000, "Asia", 10.0, 1), ("BBB", 2000, "Asia", 10.0, 3),
        ("AAA", 2001, "Asia", 10.0, 1), ("BBB", 2001, "Europe", 30.0, 1),
        ("AAA", 2002, "Asia", 10.0, 2), ("BBB", 2002, "Asia", 20.0, 1), ("CCC", 2002, "Europe", 40.0, 1),
    ]
    got = {r["year"]: r for r in inequality.inequality(spark.createDataFrame(rows, COUNTRIES), "population").collect()}
    assert tuple(got[2000])[1:] == (0.0, 0.0, 0.0, 0.0, 2)
    theil = 0.25 * math.log(0.5) + 0.75 * math.log(1.5)
    assert np.allclose([got[2001]["gini"], got[2001]["theil_between"], got[2001]["theil_within"]], [0.25, theil, 0.0])
    shares, incomes = [0.5, 0.25, 0.25], [10, 20, 40]
    spread = sum(a * b * abs(x - y) for a, x in zip(shares, incomes) for b, y in zip(shares, incomes))
    assert math.isclose(got[2002]["gini"], spread / 40) and got[2002]["theil_within"] > 0


def test_income_curve_equals_a_regression_with_a_level_for_each_area(spark):
    rng = random.Random(1)
    rows, design, logs = [], [], []
    for area in range(12):
        for _ in range(rng.choice([1, 2, 9])):
            x = rng.uniform(7, 11)
            y = area - 3 + 4 * x - 0.22 * x * x + rng.gauss(0, 0.05)
            rows.append((f"A{area}", "Asia", math.exp(x), math.exp(y)))
            design.append([x, x * x, *(float(area == i) for i in range(12))])
            logs.append(y)
    rows += [("B1", "Europe", 5.0, 1.0), ("B1", "Europe", 6.0, 2.0), ("B1", "Europe", 6.0, 0.0), ("B2", "Europe", 5.0, 1.0)]
    got = {r["region"]: r for r in development.income_curve(spark.createDataFrame(rows, GOLD)).collect()}
    linear, quadratic = np.linalg.lstsq(np.array(design), np.array(logs), rcond=None)[0][:2]
    asia = got["Asia"]
    assert np.allclose([asia["linear"], asia["quadratic"]], [linear, quadratic]) and asia["is_peak"] is True
    assert math.isclose(asia["turning_point_gdp"], math.exp(-linear / (2 * quadratic)), rel_tol=1e-6)
    assert tuple(got["Europe"]) == ("Europe", None, None, None, None, 2, 3)


def test_emissions_in_one_unit_add_up_to_the_country(spark):
    rows = [
        (1, "AAA", 2000, 9e6), (2, "aaa ", 2000, 1e7), (3, "AAA", 2001, 1.1e4), (4, "AAA", 2002, 0.0), (5, "AAA", 2003, 1.2e7),
        (6, "AAA-0001", 2000, 6e6), (7, "AAA-0002", 2000, -2e6), (8, "AAA-0001", 2002, 0.0), (9, "AAA-0001", 2004, 5e6),
        (10, "AAA-0002", 2003, None), (11, None, 2000, 1.0), (12, "AAA", None, 1.0), (13, "AAA-0003", 2000, float("nan")),
    ]
    clean = emissions.clean_emissions(spark.createDataFrame(rows, RECORDS))
    figures = {(r["area_code"], r["year"]): (r["emissions_t"], r["unit_corrected"]) for r in clean.collect()}
    assert figures["AAA", 2000] == (1e7, False) and figures["AAA", 2001] == (1.1e7, True) and figures["AAA", 2002] == (0.0, False)
    assert len(figures) == 8
    got = {(r["area_code"], r["year"]): r["reconciled_t"] for r in emissions.reconciled_emissions(clean).collect()}
    # 6 and -2 million have to become 10: three quarters of the missing 6 go to the larger one.
    assert got == {("AAA-0001", 2000): 10.5e6, ("AAA-0002", 2000): -0.5e6, ("AAA-0001", 2002): None, ("AAA-0001", 2004): None}


@pytest.mark.parametrize("name", ["avg_carbon_intensity", "carbon_intensity", "co2"])
def test_trend_lines_take_the_measure_by_any_of_its_names(spark, name):
    gold = spark.createDataFrame([("Asia", 2000, 0.5, "x")], f"region string, year int, {name} double, notes string")
    assert group_trend_lines(gold).first().asDict() == {"region": "Asia", "year": 2000, name: 0.5}
