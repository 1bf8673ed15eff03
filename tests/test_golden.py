"""Hand-made delivery rows with known results: repeats, ties, zero bases, missing endpoints,
rows that vanish with their only label, and bad text of every kind. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from panelkit.operators import aggregates, change, labels, ranking
from panelkit.plans import reports
from panelkit.plans.layers import PanelLayers
from panelkit.sources.tables import Landed
from panelkit.spec import CleaningRules, CARBON_RULES
from panelkit.streaming.ingest import LANDED_SCHEMA

HEADER = (
    'Entity,Code,Year,"Carbon intensity of GDP (kg CO2e per 2021 PPP $)",'
    '"GDP per capita, PPP (constant 2021 international $)",World region according to OWID'
)

# (entity, code, year, carbon_intensity, gdp_per_capita, world_region): made-up areas.
LINES = [
    ("Alda", "ALD", "1990", "0.5", "10000", None),
    ("Alda", "ALD", "2005", "0.5", "14000", None),
    ("Alda", "ALD", "2005", "0.25", "16000", None),
    ("Alda", "ALD", "2023", "0.25", "20000", "North"),
    ("Bora", "BOR", "1990", "0.25", "20000", None),
    ("Bora", "BOR", "2005", "0.75", "24000", None),
    ("Bora", "BOR", "2023", "0.4375", "30000", "North"),
    ("Cira", "CIR", "2023", "0.25", "40000", "North"),
    ("Duna", "DUN", "1990", "0.5", "2000", None),
    ("Duna", "DUN", "2023", "0.75", "3000", "South"),
    ("Erez", "ERZ", "1990", "0.0", "1000", None),
    ("Erez", "ERZ", "2023", "0.125", "1500", "East"),
    ("Fano", "FAN", "2023", "0.5", "5000", "West"),
    ("Gala", "GAL", "1960", "0.5", "4000", None),
    ("Gala", "GAL", "2023", None, "8000", "South"),
    ("Bloc", None, "2023", "0.5", "9000", None),
    ("Alda", "ALD", "1959", "0.5", "5000", None),
    ("Alda", "ALD", "2999", "0.5", "5000", None),
    ("Alda", "ALD", None, "0.5", "5000", None),
    ("Duna", "DUN", "2005", "n/a", "2500", None),
    ("Duna", "DUN", "2006", "0.5", None, None),
]

RULES = CleaningRules(**{**CARBON_RULES.__dict__, "periods_to": 2023})


def golden_landed(spark, lines=LINES, header=HEADER) -> Landed:
    rows = [(1, i + 2, *line, None) for i, line in enumerate(lines)]
    area = spark.createDataFrame(rows, LANDED_SCHEMA)
    files = spark.createDataFrame(
        [(1, 1, "golden.csv", header, len(lines), 1000, dt.datetime(2024, 1, 2))],
        "file_id bigint, release_id bigint, file_name string, header_line string, "
        "declared_rows bigint, byte_size bigint, landed_at timestamp_ntz",
    )
    releases = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "full")], "release_id bigint, published_at timestamp_ntz, kind string"
    )
    return Landed(area, files, releases)


@pytest.fixture(scope="module")
def layers(spark):
    return PanelLayers(golden_landed(spark), RULES)


def test_row_counts(layers):
    silver = layers.silver()
    assert layers.landed.area_reports.count() == 21
    assert silver.count() == 14
    assert layers.lookup().count() == 6
    assert layers.backfilled().count() == 13
    assert layers.country_gold().count() == 12
    assert layers.region_gold().count() == 8


def test_region_table_and_indices(layers):
    region = {(r.region, r.year): r for r in layers.region_gold().collect()}
    assert region[("North", 2005)].avg_carbon_intensity == 0.5  # repeats weigh, not mean of means
    assert region[("North", 2023)].countries_count == 3
    assert region[("North", 1990)].avg_gdp_per_capita == 15000
    idx = {
        (r.region, r.year, r.indicator): r.value
        for r in change.group_base100_long(layers.region_gold()).collect()
    }
    assert idx[("East", 1990, "carbon_intensity_index")] is None  # zero base
    assert idx[("East", 2023, "gdp_per_capita_index")] == pytest.approx(150)
    assert idx[("North", 2005, "carbon_intensity_index")] == pytest.approx(133.333333)
    assert idx[("North", 2023, "gdp_per_capita_index")] == pytest.approx(200)


def test_reports(layers):
    country, region = layers.country_gold(), layers.region_gold()
    leaders = {r.region: r.country for r in reports.group_leaders(country).collect()}
    assert leaders == {"East": "Erez", "North": "Alda", "South": "Duna", "West": "Fano"}
    chg = {r.region: (r.intensity_reduction_pct, r.gdp_growth_pct) for r in reports.group_change(region).collect()}
    assert chg == {"East": (None, 50.0), "North": (16.67, 100.0), "South": (-50.0, 50.0), "West": (None, None)}
    cov = {r.region: r.countries_count for r in reports.group_coverage(region).collect()}
    assert cov == {"East": 1, "North": 3, "South": 1, "West": 1}
    trend = [tuple(r) for r in ranking.counter_trend(country, region, 1990, 2023).collect()]
    assert trend == [("Bora", "BOR", "North", -75.0, 16.67), ("Duna", "DUN", "South", -50.0, -50.0)]
    improving = ranking.counter_trend(country, region, 1990, 2023, require_group_improved=True).collect()
    assert [r.country for r in improving] == ["Bora"]


def test_dashboard_numbers(layers):
    country = layers.country_gold()
    kpi = aggregates.period_kpis(country).where("year = 2023").first()
    assert kpi.mean_carbon_intensity == pytest.approx(0.385417, abs=1e-6)
    assert kpi.countries == 6
    assert kpi.mean_gdp_per_capita == pytest.approx(16583.333333, abs=1e-6)
    p95 = aggregates.period_quantile(country, "year", "avg_carbon_intensity", 0.95, "p").where("year = 2023")
    assert p95.first().p == pytest.approx(0.6875)


def test_two_labels_put_rows_in_both_groups(spark):
    lines = list(LINES)
    lines[0] = ("Alda", "ALD", "1990", "0.5", "10000", "South")
    layers = PanelLayers(golden_landed(spark, lines), RULES)
    alda = layers.backfilled().where("iso_code = 'ALD'")
    assert alda.count() == 8  # four valid rows, each under North and South
    conflicts = labels.conflicting_labels(layers.silver()).collect()
    assert [(r.iso_code, list(r.labels), r.n_labels) for r in conflicts] == [("ALD", ["North", "South"], 2)]


def test_nan_and_odd_text_are_dropped(spark):
    lines = LINES + [
        ("Hana", "HAN", "2023", "NaN", "100", "East"),
        ("Hana", "HAN", "1990.0", "0.5", "100", "East"),
        ("Hana", "HAN", " 2020", "1e999", "100", "East"),
        ("Hana", "HAN", "2021", "0,25", "100", "East"),
        ("Hana", "HAN", "2022", "0.25", "12,345.6", "East"),
        ("Hana", "HAN", " 2019 ", " 2.5e-1 ", " 7 ", "East"),
    ]
    layers = PanelLayers(golden_landed(spark, lines), RULES)
    hana = layers.silver().where("iso_code = 'HAN'").collect()
    assert [(r.year, r.carbon_intensity, r.gdp_per_capita) for r in hana] == [(2019, 0.25, 7.0)]
    reasons = {r.reason for r in layers.quarantine().where("code = 'HAN'").collect()}
    assert reasons == {"bad_carbon_intensity", "bad_year", "bad_gdp_per_capita"}


def test_rejected_header_drops_file(spark):
    header = HEADER.replace("2021 PPP", "2017 PPP")
    layers = PanelLayers(golden_landed(spark, header=header), RULES)
    assert layers.silver().count() == 0
    assert {r.reason for r in layers.quarantine().collect()} == {"rejected_file"}


def test_single_step_operators(spark):
    from panelkit.operators.cleaning import (
        cast_columns,
        drop_incomplete,
        exclude_sentinel,
        fill_defaults,
        filter_period_range,
        pick_measure,
        rename_columns,
    )

    df = spark.createDataFrame(
        [(" 1990", "0.5", None), ("1990.0", "NaN", "North"), ("2030", "1e3", "Unknown")],
        "Year string, ci string, grp string",
    )
    typed = cast_columns(rename_columns(df, {"Year": "year", "missing": "x"}), {"year": "int", "ci": "double"})
    assert [tuple(r) for r in typed.collect()] == [(1990, 0.5, None), (None, None, "North"), (2030, 1000.0, "Unknown")]
    filled = fill_defaults(typed, {"grp": "Unknown"})
    assert filled.where("grp = 'Unknown'").count() == 2
    assert drop_incomplete(typed, ["year", "ci"]).count() == 2
    assert filter_period_range(typed, "year", 1960, 2023).count() == 1
    assert exclude_sentinel(filled, "grp", "Unknown").count() == 1
    assert pick_measure(typed, ["avg_ci", "ci", "co2"]) == "ci"
