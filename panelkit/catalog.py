"""Named queries over a folder of landed tables.

Each function takes a session and the folder holding ``area_reports.parquet``,
``release_files.parquet`` and ``releases.parquet`` and returns a DataFrame. Queries over the
silver and gold layers build those layers lazily from the landed tables, so each is one plan
from the scans to its result; jobs that must store tables write under the shared work folder
(``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import (
    aggregates,
    areas,
    audit,
    change,
    development,
    emissions,
    inequality,
    labels,
    names,
    order_stats,
    ranking,
    series,
    sketches,
    versions,
    warping,
)
from panelkit.plans import jobs, reports
from panelkit.plans.layers import LayerPaths, PanelLayers, write_bronze, write_gold, write_silver
from panelkit.session import fresh_dir
from panelkit.sources.editions import Editions
from panelkit.sources.sinks import append_partitions, stash
from panelkit.sources.tables import Landed, normalize_names, scan_optional, scan_parquet
from panelkit.spec import CARBON_PANEL

P = CARBON_PANEL
log = logging.getLogger("panelkit")


def _layers(spark: SparkSession, root: str, store_cube: bool = False) -> PanelLayers:
    return PanelLayers(Landed.load(spark, root), store_cube=store_cube)


# Silver-level views.


def region_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (iso_code, region) labels among labelled silver rows."""
    return _layers(spark, root).lookup()


def backfilled_panel(spark: SparkSession, root: str) -> DataFrame:
    """Every silver row of a labelled code once per label of that code."""
    return _layers(spark, root, store_cube=True).backfilled()


def silver_year_range(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest year in silver."""
    return aggregates.column_range(_layers(spark, root).silver(), P.period)


def silver_profile(spark: SparkSession, root: str) -> DataFrame:
    """Silver's columns with their types and the table's row count."""
    return aggregates.profile_table(_layers(spark, root).silver())


def layer_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ten silver rows by year, iso_code, file_id, line_number."""
    silver = _layers(spark, root).silver()
    return silver.orderBy(P.period, P.key, "file_id", "line_number").limit(10)


def conflicting_region_labels(spark: SparkSession, root: str) -> DataFrame:
    """Codes carrying two or more distinct region labels."""
    return labels.conflicting_labels(_layers(spark, root).silver())


def unlabelled_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes that never carry a region label, with their silver row counts."""
    return labels.unlabelled_keys(_layers(spark, root).silver())


def entity_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per code: first and last year, years present and years missing between."""
    return aggregates.entity_coverage(_layers(spark, root).silver())


def panel_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Code-year cells held more than once, with distinct intensity values."""
    return aggregates.cell_repeats(_layers(spark, root).silver())


def invalid_codes(spark: SparkSession, root: str) -> DataFrame:
    """Per code: whether it is three capital letters, and its silver row count."""
    return aggregates.code_validity(_layers(spark, root).silver())


def quarantine_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Store the landed rows silver drops, with the first failing check; returns the table."""
    path = fresh_dir(spark, "quarantine")
    counts = jobs.write_quarantine(_layers(spark, root), path)
    log.info("quarantined lines per reason: %s", counts)
    return scan_parquet(spark, path)


def approx_region_entity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per region and year: sketch-estimated distinct codes and exact backfilled rows."""
    return aggregates.approx_group_keys(_layers(spark, root).cube)


# Gold tables built lazily.


def build_country_gold_rows(spark: SparkSession, root: str) -> DataFrame:
    """The country gold rows, built lazily (nothing stored)."""
    return _layers(spark, root).country_gold()


def build_region_gold_rows(spark: SparkSession, root: str) -> DataFrame:
    """The region gold rows, built lazily (nothing stored)."""
    return _layers(spark, root).region_gold()


# Reports over gold.


def region_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Lowest-intensity country of each region in 2023."""
    return reports.group_leaders(_layers(spark, root).country_gold())


def region_leaders_all_years(spark: SparkSession, root: str) -> DataFrame:
    """Lowest-intensity country of each region in every year."""
    return reports.group_leaders_all_periods(_layers(spark, root).country_gold())


def region_change(spark: SparkSession, root: str) -> DataFrame:
    """Per region: intensity reduction and GDP growth from 1990 to 2023, rounded."""
    return reports.group_change(_layers(spark, root).region_gold())


def region_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct codes behind each region's 2023 figure."""
    return reports.group_coverage(_layers(spark, root).region_gold())


def counter_trend_countries(spark: SparkSession, root: str) -> DataFrame:
    """The ten country series whose intensity rose most from 1990 to 2023."""
    layers = _layers(spark, root, store_cube=True)
    return ranking.counter_trend(
        layers.country_gold(), layers.region_gold(), reports.START_YEAR, reports.END_YEAR, reports.TOP_K
    )


def counter_trend_in_improving_regions(spark: SparkSession, root: str) -> DataFrame:
    """The ten country series whose intensity rose while their region's fell, 1990 to 2023."""
    layers = _layers(spark, root, store_cube=True)
    return ranking.counter_trend(
        layers.country_gold(),
        layers.region_gold(),
        reports.START_YEAR,
        reports.END_YEAR,
        reports.TOP_K,
        require_group_improved=True,
    )


def region_decoupling(spark: SparkSession, root: str) -> DataFrame:
    """Regions whose GDP grew while intensity fell or held, 1990 to 2023."""
    region = _layers(spark, root).region_gold()
    ch = change.endpoint_change(region, [P.group], reports.START_YEAR, reports.END_YEAR)
    return change.decoupling_flags(ch)


def entity_decoupling(spark: SparkSession, root: str) -> DataFrame:
    """Country series whose GDP grew while intensity fell or held, 1990 to 2023."""
    country = _layers(spark, root).country_gold()
    ch = change.endpoint_change(country, P.series, reports.START_YEAR, reports.END_YEAR)
    return change.decoupling_flags(ch)


def region_decoupled_share(spark: SparkSession, root: str) -> DataFrame:
    """Per region: series with a known decoupling flag, decoupled ones and their share."""
    return change.decoupled_share(entity_decoupling(spark, root))


def entity_change(spark: SparkSession, root: str) -> DataFrame:
    """Per country series: intensity reduction and GDP growth from 1990 to 2023."""
    country = _layers(spark, root).country_gold()
    return change.endpoint_change(country, P.series, reports.START_YEAR, reports.END_YEAR)


def year_over_year_change(spark: SparkSession, root: str) -> DataFrame:
    """Per country series row: change of both measures since its previous reported year."""
    return change.previous_period_change(_layers(spark, root).country_gold())


def region_year_over_year_change(spark: SparkSession, root: str) -> DataFrame:
    """Per region and year: change of both region means since the region's previous year."""
    return change.previous_period_change(_layers(spark, root).region_gold(), P, [P.group])


def year_over_year_decoupling(spark: SparkSession, root: str) -> DataFrame:
    """Per country series row with an earlier row: whether GDP grew while intensity fell or held
    since the previous reported year (null when either change is null)."""
    return change.decoupling_flags(change.previous_period_change(_layers(spark, root).country_gold()))


def entity_vs_region_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per country row: percent gap of both means to its region's means."""
    layers = _layers(spark, root, store_cube=True)
    return change.gap_to_group(layers.country_gold(), layers.region_gold())


def entity_base100_index(spark: SparkSession, root: str) -> DataFrame:
    """Base-100 indices per country series from its earliest year."""
    return change.entity_base100(_layers(spark, root).country_gold())


def entity_intensity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares yearly intensity trend per country series."""
    return change.intensity_trend(_layers(spark, root).country_gold())


def year_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per year: mean country intensity, country rows and mean country GDP."""
    return aggregates.period_kpis(_layers(spark, root).country_gold())


def year_p95_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Per year: exact interpolated 95th percentile of country mean intensity."""
    country = _layers(spark, root).stored_country_gold()
    return aggregates.period_quantile(
        country, P.period, P.mean_of(P.intensity), 0.95, "p95_carbon_intensity"
    )


def region_p95_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Per year and region: exact interpolated 95th percentile of country mean intensity."""
    country = _layers(spark, root).stored_country_gold()
    return order_stats.interpolated_quantile(
        country, [P.period, P.group], P.mean_of(P.intensity), 0.95, "p95_carbon_intensity"
    )


def approx_year_p95_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Per year: sketch-based 95th percentile of country mean intensity, and the row count."""
    country = _layers(spark, root).country_gold()
    return aggregates.approx_period_quantile(country, P.period, P.mean_of(P.intensity), 0.95)


def map_values(spark: SparkSession, root: str) -> DataFrame:
    """Per country row: intensity and its colour value capped at the year's 95th percentile."""
    return reports.map_values(_layers(spark, root).stored_country_gold())


def top10_intensity_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the ten highest-intensity country rows, ranked."""
    return reports.top_intensity_by_period(_layers(spark, root).country_gold())


def efficiency_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Country rows ranked within each year by GDP per unit of intensity."""
    return ranking.efficiency_ranks(_layers(spark, root).stored_country_gold())


def entity_trajectories(spark: SparkSession, root: str) -> DataFrame:
    """The (GDP, intensity) point of every country series and year."""
    return reports.entity_trajectories(_layers(spark, root).country_gold())


def region_trend_lines(spark: SparkSession, root: str) -> DataFrame:
    """Intensity by year, one series per region."""
    return reports.group_trend_lines(_layers(spark, root).region_gold())


def region_paired_series(spark: SparkSession, root: str) -> DataFrame:
    """GDP and intensity side by side per region and year."""
    return reports.paired_series(_layers(spark, root).region_gold())


def region_base100_index(spark: SparkSession, root: str) -> DataFrame:
    """Both base-100 indices per region and year, long form."""
    return change.group_base100_long(_layers(spark, root).region_gold())


def decade_means(spark: SparkSession, root: str) -> DataFrame:
    """Per region and decade: means of the yearly region means."""
    return aggregates.decade_means(_layers(spark, root).region_gold())


def entity_decade_means(spark: SparkSession, root: str) -> DataFrame:
    """Per country series and decade: means of its yearly means, and the number of years."""
    return aggregates.decade_means(_layers(spark, root).country_gold(), P, 10, P.series)


def region_decade_change(spark: SparkSession, root: str) -> DataFrame:
    """Per region and decade: change of the decade means since the region's previous decade."""
    return aggregates.decade_change(aggregates.decade_means(_layers(spark, root).region_gold()))


def available_years(spark: SparkSession, root: str) -> DataFrame:
    """Years present in the country gold table, newest first."""
    country = _layers(spark, root).country_gold()
    return country.select(P.period).distinct().orderBy(F.col(P.period).desc())


def available_regions(spark: SparkSession, root: str) -> DataFrame:
    """Regions present in the trends gold table, ascending."""
    region = _layers(spark, root).region_gold()
    return region.select(P.group).distinct().orderBy(P.group)


# Deliveries and versions.


def duplicate_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines present more than once, with their copies."""
    return aggregates.duplicate_lines(Landed.load(spark, root).area_reports)


def validate_release_files(spark: SparkSession, root: str) -> DataFrame:
    """Store per-file header, release and line-count checks with the acceptance decision, and
    set aside the lines of rejected files; returns the stored checks."""
    folder = fresh_dir(spark, "file_status")
    report = jobs.write_file_status(Landed.load(spark, root), f"{folder}/status", f"{folder}/quarantine")
    log.info("file status rows: %s", report.metrics)
    return scan_parquet(spark, report.path)


def release_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per file: landing delay and whether it landed after files of later releases."""
    landed = Landed.load(spark, root)
    return audit.release_lateness(landed.release_files, landed.releases)


def daily_landing_volume_batch(spark: SparkSession, root: str) -> DataFrame:
    """Files and landed lines per landing day, over the whole landed table."""
    landed = Landed.load(spark, root)
    return audit.landing_volume(landed.area_reports, landed.release_files)


def _published_silver(spark: SparkSession, root: str) -> DataFrame:
    rows = _layers(spark, root).silver_with_release()
    return rows.where(F.col("published_at").isNotNull())


CURRENT_COLUMNS = [
    "iso_code", "year", "country", "carbon_intensity", "gdp_per_capita", "region", "release_id", "published_at"
]


def current_panel(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every published version into a current table keyed by code and year (latest
    publication wins); returns the stored table."""
    table = Editions(spark, fresh_dir(spark, "current"))
    jobs.upsert_current(table, _published_silver(spark, root))
    return table.read().select(*CURRENT_COLUMNS)


def _current_labelled(spark: SparkSession, root: str) -> DataFrame:
    return versions.current_with_labels(_layers(spark, root).silver_with_release())


def current_country_gold(spark: SparkSession, root: str) -> DataFrame:
    """Store country gold over the current panel, labels from all silver rows; returns it."""
    path = fresh_dir(spark, "current_gold_country")
    write_gold(versions.current_entity_gold(_current_labelled(spark, root)), path, "gold_country")
    return scan_parquet(spark, path)


def current_region_gold(spark: SparkSession, root: str) -> DataFrame:
    """Store region gold over the current panel, labels from all silver rows; returns it."""
    path = fresh_dir(spark, "current_gold_region")
    write_gold(versions.current_group_gold(_current_labelled(spark, root)), path, "gold_region")
    return scan_parquet(spark, path)


def revision_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per code and year: releases holding it, first and latest intensity, revision percent."""
    return versions.revision_summary(versions.release_versions(_published_silver(spark, root)))


def release_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per release: cells it holds, and how many are new, revised or unchanged."""
    return versions.release_change_counts(versions.release_versions(_published_silver(spark, root), bucket="day"))


# Jobs that store layers under the shared work folder and return what they stored.


def land_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land the delivered rows unchanged as bronze; returns the stored table."""
    path = fresh_dir(spark, "bronze")
    report = write_bronze(Landed.load(spark, root).area_reports, path)
    log.info("bronze: %s", report.metrics)
    return scan_parquet(spark, path)


def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Clean the landed rows into silver, stored by year; returns the stored table."""
    path = fresh_dir(spark, "silver")
    report = write_silver(_layers(spark, root).silver(), path)
    log.info("silver: %s", report.metrics)
    return scan_parquet(spark, path)


def _stored_gold(spark: SparkSession, root: str) -> LayerPaths:
    paths = LayerPaths(fresh_dir(spark, "layers"))
    layers = _layers(spark, root)
    jobs.build_gold_from(spark, layers.silver(), paths, tasks=layers.tasks)
    return paths


def build_country_gold(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the country gold table by year; returns the stored table."""
    path = fresh_dir(spark, "gold_country")
    write_gold(_layers(spark, root).country_gold(), path, "gold_country")
    return scan_parquet(spark, path)


def build_region_gold(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the region gold table by year; returns the stored table."""
    path = fresh_dir(spark, "gold_region")
    write_gold(_layers(spark, root).region_gold(), path, "gold_region")
    return scan_parquet(spark, path)


def build_trends_gold(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the trends gold table (the region table's rows); returns it."""
    path = fresh_dir(spark, "gold_trends")
    write_gold(_layers(spark, root).region_gold(), path, "gold_trends")
    return scan_parquet(spark, path)


def refresh_all_layers(spark: SparkSession, root: str) -> DataFrame:
    """Run bronze, silver and the three gold tables in order; rows written per table."""
    paths = LayerPaths(fresh_dir(spark, "layers"))
    written = jobs.refresh_all_layers(spark, Landed.load(spark, root), paths)
    rows = [(layer, written[layer].rows) for layer in LAYER_ORDER]
    return spark.createDataFrame(rows, "layer string, rows bigint")


LAYER_ORDER = ["bronze", "silver", "gold_country", "gold_region", "gold_trends"]


def load_gold_optional(spark: SparkSession, root: str) -> DataFrame | None:
    """Store the country gold table, then open it as the dashboard does (names normalized)."""
    path = fresh_dir(spark, "gold_country")
    write_gold(_layers(spark, root).country_gold(), path, "gold_country")
    table = scan_optional(spark, path)
    return None if table is None else normalize_names(table)


def insight_report(spark: SparkSession, root: str) -> DataFrame:
    """The insight report over stored gold tables, all sections in one long frame."""
    paths = _stored_gold(spark, root)
    report = reports.insight_report(
        scan_parquet(spark, paths.gold_country), scan_parquet(spark, paths.gold_region)
    )
    return report.as_long()


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every dashboard number over stored gold tables, in one long frame."""
    paths = _stored_gold(spark, root)
    board = reports.dashboard(
        scan_parquet(spark, paths.gold_country), scan_parquet(spark, paths.gold_trends)
    )
    return board.as_long()


def landing_cutoff(spark: SparkSession, root: str) -> dt.datetime:
    """The cut-off used by the incremental jobs: about half of the files landed at or before it.
    An approximate median, as the jobs' results do not depend on the exact place of the cut."""
    files = Landed.load(spark, root).release_files
    micros = files.select(
        F.timestamp_diff("MICROSECOND", F.lit(_EPOCH), F.col("landed_at")).alias("us")
    )
    value = micros.agg(F.percentile_approx("us", 0.5).alias("t")).first()["t"]
    return _EPOCH + dt.timedelta(microseconds=int(value))


_EPOCH = dt.datetime(1970, 1, 1)


def incremental_silver_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Silver for files landed up to a cut-off, then an incremental run for the rest, and a
    repeated run; returns the resulting silver rows."""
    landed = Landed.load(spark, root)
    cutoff = landing_cutoff(spark, root)
    target = jobs.IncrementalSilver(fresh_dir(spark, "incremental"))
    jobs.refresh_silver(spark, landed, target, None, cutoff)
    jobs.refresh_silver(spark, landed, target, cutoff)
    jobs.refresh_silver(spark, landed, target, cutoff)
    return target.read(spark)


def incremental_gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Gold built from files landed up to a cut-off, then refreshed for the later files by
    rewriting only affected years; returns the region gold rows."""
    landed = Landed.load(spark, root)
    cutoff = landing_cutoff(spark, root)
    paths = LayerPaths(fresh_dir(spark, "layers"))

    def silver(after: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
        """Only the lines of these files are parsed."""
        lines = jobs.silver_of_files(landed.area_reports, landed.release_files, after, until)
        return PanelLayers(replace(landed, area_reports=lines)).silver()

    write_silver(silver(None, cutoff), paths.silver)
    jobs.build_gold_from(spark, scan_parquet(spark, paths.silver), paths)
    stored = stash(silver(cutoff, None), "new_silver")
    append_partitions(stored, paths.silver, P.period)
    jobs.refresh_gold_years(spark, paths.silver, stored, paths)
    return scan_parquet(spark, paths.gold_region)


def rewrite_gold_years(spark: SparkSession, root: str) -> DataFrame:
    """Country gold of files up to a cut-off, then the years present in the gold of the later
    files alone replaced by those rows; returns the resulting table."""
    landed = Landed.load(spark, root)
    cutoff = landing_cutoff(spark, root)
    layers = _layers(spark, root)
    silver = layers.silver()
    path = fresh_dir(spark, "gold_country")
    before = jobs.silver_of_files(silver, landed.release_files, None, cutoff)
    after = jobs.silver_of_files(silver, landed.release_files, cutoff, None)
    write_gold(aggregates.entity_period_means(before, tasks=layers.tasks), path, "gold_country")
    write_gold(aggregates.entity_period_means(after, tasks=layers.tasks), path, "gold_country")
    return scan_parquet(spark, path)


def quarantine_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines kept out of silver, counted per first failing check."""
    quarantine = _layers(spark, root).quarantine()
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


# Emissions, areas and models.


FORECAST_ORIGIN = 2020
FORECAST_YEARS = 3
PATH_CLUSTERS = 4


def _emissions_rows(spark: SparkSession, root: str) -> DataFrame:
    return emissions.area_emissions(
        _current_labelled(spark, root),
        scan_parquet(spark, f"{root}/area_emissions.parquet"),
        scan_parquet(spark, f"{root}/area_population.parquet"),
        keep=("_labels",),
    )


def build_emissions_gold(spark: SparkSession, root: str) -> DataFrame:
    """Store emissions, GDP and the intensity computed from them per code and year; returns the table."""
    path = fresh_dir(spark, "gold_emissions")
    write_gold(_emissions_rows(spark, root).drop("_labels"), path, "gold_emissions")
    return scan_parquet(spark, path)


def build_region_emissions_gold(spark: SparkSession, root: str) -> DataFrame:
    """Store total emissions, GDP and population of each region's countries by year; returns the table."""
    path = fresh_dir(spark, "gold_region_emissions")
    write_gold(emissions.group_emissions(_emissions_rows(spark, root), "_labels"), path, "gold_region_emissions")
    return scan_parquet(spark, path)


def footprint_decoupling(spark: SparkSession, root: str) -> DataFrame:
    """Per code: fall of total emissions and growth of GDP per capita from 1990 to 2023."""
    return emissions.footprint_decoupling(_emissions_rows(spark, root), reports.START_YEAR, reports.END_YEAR)


def emissions_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Per code: change in emissions from 1990 to 2023 due to population, wealth and intensity."""
    return emissions.emissions_drivers(_emissions_rows(spark, root), reports.START_YEAR, reports.END_YEAR)


def build_area_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Store the master list of areas, one record for all spellings of a code; returns it."""
    return stash(areas.area_dimension(_layers(spark, root).silver()), "areas")


def region_label_history(spark: SparkSession, root: str) -> DataFrame:
    """Store from which publication to which each region label of a code held; returns the table."""
    return stash(areas.label_history(_published_silver(spark, root)), "region-labels")


def region_means_by_vintage(spark: SparkSession, root: str) -> DataFrame:
    """Region means per year as known at the end of each calendar year with a publication."""
    layers = _layers(spark, root)
    years = layers.landed.releases.select(F.year("published_at").alias("y")).distinct().orderBy("y")
    return versions.group_means_by_vintage(layers.silver_with_release(), [r["y"] for r in years.collect()])


def withdraw_release(spark: SparkSession, root: str) -> DataFrame:
    """Take the latest release out of stored silver and the current panel; returns the panel."""
    silver = Editions(spark, fresh_dir(spark, "silver"), "publication_month")
    current = Editions(spark, fresh_dir(spark, "current"))
    layers = _layers(spark, root)
    silver.replace(layers.silver_with_release().withColumn(silver.by, jobs.publication_month()))
    jobs.upsert_current(current, silver.read().where(F.col("published_at").isNotNull()))
    latest = layers.landed.releases.agg(F.max(F.struct("published_at", "release_id")).alias("r")).first()["r"]
    jobs.withdraw_release(latest["release_id"], silver, current)
    return current.read().select(*CURRENT_COLUMNS)


def _current_rows(spark: SparkSession, root: str) -> DataFrame:
    return versions.latest_versions(_published_silver(spark, root))


def gdp_intensity_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Per region: percent change of intensity that goes with one percent more GDP per capita."""
    return development.wealth_elasticity(versions.current_entity_gold(_current_labelled(spark, root)))


def intensity_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per code: intensity forecast from 2020 for the next three years, beside the reported values."""
    return development.intensity_forecast(
        stash(_current_rows(spark, root), "current"), FORECAST_ORIGIN, FORECAST_YEARS
    )


def development_path_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Codes in four groups by how far wealth and intensity moved from 1990 to 2023."""
    return development.development_paths(
        _current_rows(spark, root), reports.START_YEAR, reports.END_YEAR, PATH_CLUSTERS
    )


# Series of areas, whatever the spelling of their codes.


AREA_CODE = "area_code"


def gap_filled_panel(spark: SparkSession, root: str) -> DataFrame:
    """Per area and year from its first to its last report: both measures, interpolated in gaps."""
    published = _published_silver(spark, root).withColumn(AREA_CODE, areas.area_code(P.key))
    by_area = replace(P, key=AREA_CODE)
    return series.fill_gaps(versions.latest_versions(published, by_area, P.measure_names), AREA_CODE)


def trend_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Per area with ten reported years: when its intensity took a new course, and its change before and after."""
    return series.trend_breaks(gap_filled_panel(spark, root), AREA_CODE)


def robust_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per area: median yearly change of intensity, and whether it rises or falls beyond chance."""
    return series.robust_trends(gap_filled_panel(spark, root), AREA_CODE)


def income_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per region: intensity as a curve of GDP per capita, and the GDP per capita at which it turns."""
    return development.income_curve(versions.current_entity_gold(_current_labelled(spark, root)))


def regional_inequality(spark: SparkSession, root: str) -> DataFrame:
    """Per year: Gini and Theil index of income between countries, and its parts between and within regions."""
    layers = _layers(spark, root)
    silver = stash(layers.silver_with_release(), "silver")
    regions = areas.area_dimension(silver).select(F.col("area_code").alias(P.key), P.group)
    current = versions.latest_versions(silver.where("published_at is not null"), carry=[P.wealth])
    population = emissions.latest_records(scan_parquet(spark, f"{root}/area_population.parquet"), "population")
    people = population.where("population > 0").withColumnRenamed("code", P.key)
    countries = current.where(F.col(P.key).rlike(emissions.COUNTRY_CODE) & (F.col(P.wealth) > 0))
    return inequality.inequality(countries.join(people, [P.key, P.period]).join(regions, P.key), "population")


def build_clean_emissions(spark: SparkSession, root: str) -> DataFrame:
    """Store one emissions figure per area and year, all in tonnes; returns the table."""
    records = scan_parquet(spark, f"{root}/area_emissions.parquet")
    return stash(emissions.clean_emissions(records), "clean-emissions")


def reconciled_emissions(spark: SparkSession, root: str) -> DataFrame:
    """Per sub-national area and year: emissions adjusted to add up to the country's figure."""
    return emissions.reconciled_emissions(build_clean_emissions(spark, root))


def codes_for_unnamed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per area name of the rows dropped for lack of a code: the codes of the areas with the most similar name."""
    layers = _layers(spark, root)
    unnamed = layers.quarantine().where("reason = 'null_code'")
    return names.codes_for_names(unnamed, areas.area_dimension(layers.silver()), "entity")


def stored_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Per region and span of years: rows, number of areas and median intensity, from one stored summary a year."""
    stored = stash(sketches.summaries(backfilled_panel(spark, root)), "summaries")
    return sketches.spans(stored)


def similar_paths(spark: SparkSession, root: str) -> DataFrame:
    """Per area: the five areas whose wealth and intensity developed most alike, at whatever pace."""
    return warping.similar_paths(gap_filled_panel(spark, root), AREA_CODE)
