"""Change, revision and emissions operators against values worked out by hand."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from panelkit.operators import change, emissions, versions
from panelkit.operators.order_stats import rows_before
from panelkit.plans import jobs
from panelkit.sources.editions import Editions

GOLD = "country string, iso_code string, region string, year int, avg_carbon_intensity double, avg_gdp_per_capita double"
VERSIONS = (
    "iso_code string, year int, country string, region string, carbon_intensity double, gdp_per_capita double, "
    "file_id long, line_number long, release_id long, published_at timestamp_ntz"
)


@pytest.fixture
def gold(spark):
    rows = [
        ("Alpha", "AAA", "Asia", 1990, 0.5, 100.0),
        ("Alpha", "AAA", "Asia", 2000, 0.25, 150.0),
        ("Alpha", "AAA", "Asia", 2023, 0.25, 150.0),
        ("Beta", "BBB", "Asia", 1990, 0.0, 100.0),  # no intensity to compare with
        ("Beta", "BBB", "Asia", 2023, 0.4, 200.0),
        ("Gamma", "CCC", "Asia", 2023, 0.4, 200.0),  # no row at the start
        ("Delta", "DDD", "Asia", 1990, 0.5, 100.0),
        ("Delta", "DDD", "Asia", 2023, 0.5, 90.0),
    ]
    return spark.createDataFrame(rows, GOLD)


def test_decoupling_and_its_share(gold):
    series = ["country", "iso_code", "region"]
    flags = change.decoupling_flags(change.endpoint_change(gold, series, 1990, 2023))
    got = {r["iso_code"]: (r["intensity_reduction_pct"], r["gdp_growth_pct"], r["is_decoupled"]) for r in flags.collect()}
    assert got["AAA"] == (50.0, 50.0, True)
    assert got["BBB"] == (None, 100.0, None)
    assert got["DDD"] == (0.0, -10.0, False)
    share = change.decoupled_share(flags).first()
    assert (share["region"], share["series"], share["decoupled"], share["share"]) == ("Asia", 2, 1, 0.5)


def test_change_since_the_previous_reported_year(gold):
    got = {(r["iso_code"], r["year"]): tuple(r)[-3:] for r in change.previous_period_change(gold).collect()}
    assert got == {
        ("AAA", 2000): (1990, 50.0, 50.0),
        ("AAA", 2023): (2000, 0.0, 0.0),
        ("BBB", 2023): (1990, None, 100.0),
        ("DDD", 2023): (1990, 0.0, -10.0),
    }


def test_gap_to_the_region(spark, gold):
    region = spark.createDataFrame(
        [("Asia", 1990, 0.0, 50.0), ("Asia", 2023, 0.2, 200.0)],
        "region string, year int, avg_carbon_intensity double, avg_gdp_per_capita double",
    )
    got = {(r["iso_code"], r["year"]): (r["intensity_gap_pct"], r["gdp_gap_pct"]) for r in change.gap_to_group(gold, region).collect()}
    assert ("AAA", 2000) not in got
    assert got["AAA", 1990] == (None, 100.0)
    assert got["BBB", 2023] == (100.0, 0.0)


@pytest.fixture
def delivered(spark):
    def row(code, year, value, file, line, release, day):
        return (code, year, code.title(), "Asia", value, 10.0, file, line, release, datetime(2020, 1, day))

    rows = [
        row("AAA", 2000, 0.2, 9, 2, 1, 1),  # landed late, published first
        row("AAA", 2000, 0.3, 1, 2, 2, 2),
        row("AAA", 2000, 0.4, 1, 3, 2, 2),  # a later line of the same file counts
        row("AAA", 2000, 0.4, 2, 2, 3, 2),  # same day: the greater release comes last
        row("BBB", 2001, 0.0, 1, 4, 2, 2),
        row("BBB", 2001, 0.1, 2, 3, 3, 2),
        row("CCC", 2002, 0.7, 2, 4, 3, 2),
    ]
    return spark.createDataFrame(rows, VERSIONS)


def test_revisions_and_release_changes(delivered):
    per_release = versions.release_versions(delivered)
    summary = {r["iso_code"]: tuple(r)[2:] for r in versions.revision_summary(per_release).collect()}
    assert summary["AAA"][:3] == (3, 0.2, 0.4) and math.isclose(summary["AAA"][3], 100.0)
    assert summary["BBB"] == (2, 0.0, 0.1, None)
    counts = {r["release_id"]: tuple(r)[1:] for r in versions.release_change_counts(per_release).collect()}
    # cells, new, revised, unchanged
    assert counts == {1: (1, 1, 0, 0), 2: (2, 1, 1, 0), 3: (3, 1, 1, 1)}


def test_withdrawn_release_gives_way_to_earlier_versions(spark, delivered, tmp_path):
    silver, panel = (Editions(spark, str(tmp_path / name)) for name in ("silver", "current"))
    silver.replace(delivered)
    jobs.upsert_current(panel, silver.read())

    def current(table):
        return {r["iso_code"]: (r["release_id"], r["carbon_intensity"]) for r in table.collect()}

    before = panel.read()
    assert current(before) == {"AAA": (3, 0.4), "BBB": (3, 0.1), "CCC": (3, 0.7)}
    for release in (3, 3, 77):  # a rerun, and a release without rows, change nothing
        jobs.withdraw_release(release, silver, panel)
        assert current(panel.read()) == {"AAA": (2, 0.4), "BBB": (2, 0.0)}
        assert silver.read().where("release_id = 3").isEmpty()
    assert current(before) == {"AAA": (3, 0.4), "BBB": (3, 0.1), "CCC": (3, 0.7)}  # whoever had opened it


def test_withdrawal_leaves_other_months_of_publication(spark, delivered, tmp_path):
    silver, panel = Editions(spark, str(tmp_path / "silver"), "month"), Editions(spark, str(tmp_path / "current"))
    silver.replace(delivered.withColumn("month", F.when(F.col("release_id") == 3, "late").otherwise(jobs.publication_month())))
    jobs.upsert_current(panel, silver.read())
    before = silver.state()["folders"]
    jobs.withdraw_release(3, silver, panel)
    assert {r["iso_code"]: (r["release_id"], r["carbon_intensity"]) for r in panel.read().collect()} == {"AAA": (2, 0.4), "BBB": (2, 0.0)}
    assert silver.state()["folders"] == {month: found for month, found in before.items() if month != "late"}


def test_withdrawal_leaves_other_years_and_survives_a_stop(spark, delivered, tmp_path, monkeypatch):
    silver, panel = (Editions(spark, str(tmp_path / name)) for name in ("silver", "current"))
    silver.replace(delivered.where("release_id < 3"))
    jobs.upsert_current(panel, silver.read())
    before = silver.state()["folders"], panel.state()["folders"]

    def stop(*_):
        raise InterruptedError("stopped")

    monkeypatch.setattr(panel, "switch", stop)  # silver is done; the panel's files are written, but not in effect
    with pytest.raises(InterruptedError):
        jobs.withdraw_release(2, silver, panel)
    monkeypatch.undo()
    assert {(r["iso_code"], r["release_id"]) for r in panel.read().collect()} == {("AAA", 2), ("BBB", 2)}
    jobs.withdraw_release(2, silver, panel)
    assert [(r["iso_code"], r["release_id"]) for r in panel.read().collect()] == [("AAA", 1)]
    assert set(before[0]) == {"2000", "2001"} and set(silver.state()["folders"]) == {"2000"}
    after = silver.state()["folders"], panel.state()["folders"]
    jobs.upsert_current(panel, delivered.where("year = 2002"))  # another year keeps its files
    assert panel.state()["folders"]["2000"] == after[1]["2000"] != before[1]["2000"]


def test_emissions_effects_add_up(spark):
    rows = [
        ("AAA", 1990, 100.0, 10, 5.0),
        ("AAA", 2023, 80.0, 20, 8.0),
        ("BBB", 1990, 50.0, 10, 5.0),
        ("BBB", 2023, 50.0, 20, 5.0),  # people doubled, intensity halved
        ("CCC", 1990, -3.0, 10, 5.0),
        ("CCC", 2023, 1.0, 10, 6.0),
    ]
    areas = spark.createDataFrame(rows, "iso_code string, year int, emissions_t double, population long, gdp_per_capita double")
    got = {r[0]: tuple(r)[1:] for r in emissions.emissions_drivers(areas, 1990, 2023).collect()}
    assert set(got) == {"AAA", "BBB"}
    assert all(math.isclose(sum(effects), total, abs_tol=1e-9) for total, *effects in got.values())
    assert math.isclose(got["BBB"][1], 50 * math.log(2)) and math.isclose(got["BBB"][3], -50 * math.log(2))
    flags = {r[0]: tuple(r)[1:] for r in emissions.footprint_decoupling(areas, 1990, 2023).collect()}
    assert flags["AAA"][0] == 20.0 and math.isclose(flags["AAA"][1], 60.0) and flags["AAA"][2] is True
    assert flags["BBB"] == (0.0, 0.0, False)
    assert flags["CCC"][0] is None and flags["CCC"][2] is None


def test_finer_buckets_count_the_same_rows(spark):
    df = spark.range(3000).selectExpr("id % 2 AS g", "cast(id * 7 % 500 AS double) / 500 AS v")
    coarse, fine = (sorted(rows_before(df, "g", "v", rows_per_bucket=n).collect()) for n in (10_000, 2))
    assert coarse == fine and len(fine) == 500


def test_previous_versions_are_found_without_a_join(spark):
    """Within a day and across days, for cells that releases skip too."""
    # Made up for the test: (code, release, publication, intensity); two releases share a day, and release 4 a time.
    delivered = [
        ("AAA", 1, "2020-01-01 08:00", 1.0), ("AAA", 2, "2020-01-01 09:00", 2.0), ("AAA", 3, "2020-01-05 08:00", 2.0),
        ("AAA", 4, "2020-01-05 08:00", 3.0), ("BBB", 2, "2020-01-01 09:00", 5.0), ("BBB", 4, "2020-01-05 08:00", 5.0),
    ]
    rows = spark.createDataFrame(
        [(code, 2000, release, at, 1, 1, value, 1.0) for code, release, at, value in delivered],
        "iso_code string, year int, release_id long, at string, file_id long, line_number long, carbon_intensity double, gdp_per_capita double",
    ).withColumn("published_at", F.to_timestamp("at"))
    found = versions.previous_versions(versions.release_versions(rows, bucket="day"))
    previous = {(r.iso_code, r.release_id): r._prev and r._prev.carbon_intensity for r in found.collect()}
    assert previous == {
        ("AAA", 1): None, ("AAA", 2): 1.0, ("AAA", 3): 2.0, ("AAA", 4): 2.0, ("BBB", 2): None, ("BBB", 4): 5.0
    }
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
