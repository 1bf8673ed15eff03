"""Batch jobs that store layers: full refresh, incremental silver and gold refresh, year rewrite.

Incremental silver appends the rows of newly landed files to the year partitions and keeps a
log of the files whose rows are committed. Readers see only rows of
committed ``(file, run)`` pairs, so a run interrupted before its commit leaves nothing visible
and its files are added again by the next run. Gold is refreshed by rewriting only the years
that new rows or new labels change.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.aggregates import (
    entity_means_from_cube,
    group_means_from_cube,
    lookup_from_cube,
    panel_cube,
)
from panelkit.operators.audit import validate_files
from panelkit.operators.cleaning import accepted_files, classify_landed, silver_rows
from panelkit.operators.labels import labelled
from panelkit.operators.versions import latest_versions, upsert_latest
from panelkit.plans.layers import (
    LayerPaths,
    PanelLayers,
    WriteReport,
    write_bronze,
    write_gold,
    observe_rows,
    write_gold_tables,
    write_silver,
)
from panelkit.sources.editions import Editions
from panelkit.sources.sinks import append_partitions, stash
from panelkit.sources.tables import Landed, scan_optional, scan_parquet
from panelkit.spec import CARBON_PANEL, CARBON_RULES, SILVER_COLUMNS, CleaningRules, Panel


def refresh_all_layers(
    spark: SparkSession, landed: Landed, paths: LayerPaths, rules: CleaningRules = CARBON_RULES
) -> dict[str, WriteReport]:
    """Land bronze, clean it into silver, then build the three gold tables, in that order.

    Each layer is read back from storage by the next, so a later step never recomputes an
    earlier one; the first failing step raises and stops the run before later tables are
    written. Rerunning on the same input replaces every table with the same rows.
    """
    reports = {"bronze": write_bronze(landed.area_reports, paths.bronze, rules.required_raw)}
    bronze = scan_parquet(spark, paths.bronze)
    layers = PanelLayers(Landed(bronze, landed.release_files, landed.releases), rules)
    reports["silver"] = write_silver(layers.silver(), paths.silver)
    reports.update(write_gold_tables(spark, paths.silver, paths))
    return reports


def files_landed(release_files: DataFrame, after: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
    """Files with ``after < landed_at <= until`` (either bound may be open)."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col("landed_at") > F.lit(after))
    if until is not None:
        cond = cond & (F.col("landed_at") <= F.lit(until))
    return release_files.where(cond)


@dataclass
class IncrementalSilver:
    """An incrementally maintained silver table with its file logs.

    ``silver`` is partitioned by year; each row carries the ``run_id`` of the run that wrote it.
    ``committed`` records a file and its run once all of that run's rows are written. A row is part of silver exactly when its
    ``(file_id, run_id)`` is committed, so rows left by a run that stopped before its commit are
    never read, and the files of that run are added again by the next run.
    """

    root: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/carbon_intensity"

    @property
    def committed(self) -> str:
        return f"{self.root}/silver/_files_committed"

    def read(self, spark: SparkSession) -> DataFrame:
        """Committed silver rows in the standard silver column order.

        The committed log has one row per file, so the planner broadcasts it while it is small
        and otherwise joins it by ``file_id``.
        """
        rows = scan_optional(spark, self.silver)
        committed = scan_optional(spark, self.committed)
        if rows is None or committed is None:
            return spark.createDataFrame([], SILVER_SCHEMA)
        visible = rows.join(committed.select("file_id", "run_id"), ["file_id", "run_id"], "left_semi")
        return visible.select(*SILVER_COLUMNS)


SILVER_SCHEMA = (
    "file_id bigint, line_number bigint, country string, iso_code string, "
    "carbon_intensity double, gdp_per_capita double, region string, notes string, year int"
)


def refresh_silver(
    spark: SparkSession,
    landed: Landed,
    target: IncrementalSilver,
    after: dt.datetime | None = None,
    until: dt.datetime | None = None,
    rules: CleaningRules = CARBON_RULES,
    panel: Panel = CARBON_PANEL,
) -> WriteReport:
    """Append to silver the rows of files landed in ``(after, until]`` not yet committed.

    Steps: append the files' silver rows (tagged with the run) to the year partitions, then commit
    the files. Rows of a run that stopped in between stay invisible; no stored file is rewritten.
    Running again with no new files writes nothing; a run after a stop adds the stopped run's
    files once.
    """
    committed = scan_optional(spark, target.committed)
    candidates = files_landed(landed.release_files, after, until).select("file_id", "landed_at")
    if committed is not None:
        candidates = candidates.join(committed.select("file_id"), "file_id", "left_anti")
    run_id = uuid.uuid4().hex
    new_files = stash(candidates.withColumn("run_id", F.lit(run_id)), "new_files")
    if not new_files.take(1):
        return WriteReport(target.silver, {"rows": 0})
    append_silver_rows(landed, new_files, target, run_id, rules, panel)
    new_files.write.mode("append").parquet(target.committed)
    return WriteReport(target.silver, {"run_id": run_id})


def append_silver_rows(
    landed: Landed,
    new_files: DataFrame,
    target: IncrementalSilver,
    run_id: str,
    rules: CleaningRules = CARBON_RULES,
    panel: Panel = CARBON_PANEL,
) -> None:
    """Append the silver rows of ``new_files``, tagged with ``run_id``, to the year partitions."""
    ids = new_files.select("file_id")
    files = accepted_files(landed.release_files, rules).join(ids, "file_id", "left_semi")
    # The range of the new files' ids reaches the scan, which skips the row groups of other files.
    low, high = ids.agg(F.min("file_id"), F.max("file_id")).first()
    rows = landed.area_reports.where(F.col("file_id").between(low, high)).join(ids, "file_id", "left_semi")
    silver = silver_rows(classify_landed(rows, files.select("file_id"), rules, panel), rules, panel)
    tagged = silver.select(*[c for c in silver.columns if c != panel.period], F.lit(run_id).alias("run_id"), panel.period)
    append_partitions(tagged, target.silver, panel.period)


def silver_of_files(silver: DataFrame, release_files: DataFrame, after=None, until=None) -> DataFrame:
    """Silver rows, or landed lines, whose file landed in ``(after, until]``."""
    files = files_landed(release_files, after, until).select("file_id")
    return silver.join(files, "file_id", "left_semi")


def refresh_gold_years(
    spark: SparkSession,
    silver_path: str,
    new_rows: DataFrame,
    paths: LayerPaths,
    panel: Panel = CARBON_PANEL,
) -> list[int]:
    """Rewrite the gold years that ``new_rows`` (silver rows just added to ``silver_path``) change.

    Affected years are the years of new rows whose code has a label, plus every year of a code that
    gained one (a new label moves all of that code's rows). They are noted beside the gold tables
    before the first table is written and struck out after the last, so a run after a stop also
    rewrites the years that the stopped run left half done. Only affected years are read from silver
    and replaced. There is at most one value per accepted year, so they are collected.
    """
    silver = scan_parquet(spark, silver_path)
    new_rows = stash(new_rows.select(panel.key, panel.group, panel.period), "new_rows")
    old_lookup = scan_parquet(spark, paths.gold_country).select(panel.key, panel.group).distinct()
    new_labels = labelled(new_rows, panel).select(panel.key, panel.group).distinct()
    grown = stash(new_labels.join(old_lookup, [panel.key, panel.group], "left_anti"), "new_labels")
    lookup = stash(old_lookup.unionByName(grown).distinct(), "lookup")
    visible = new_rows.join(lookup.select(panel.key).distinct(), panel.key, "left_semi")
    changed = {r[0] for r in visible.select(panel.period).distinct().collect()}
    # Years that change anyway need not be searched for codes with a new label.
    others = silver.where(~F.col(panel.period).isin(sorted(changed)))
    relabelled = others.join(grown.select(panel.key).distinct(), panel.key, "left_semi")
    changed |= {r[0] for r in relabelled.select(panel.period).distinct().collect()}
    years = sorted(changed | _unfinished_years(spark, paths))
    if not years:
        return []
    _note_unfinished(spark, paths, years)
    affected = silver.where(F.col(panel.period).isin(years))
    cube = stash(panel_cube(affected, panel), "cube")
    write_gold(entity_means_from_cube(cube, lookup, panel), paths.gold_country, "gold_country", panel)
    write_gold(group_means_from_cube(cube, lookup, panel), paths.gold_region, "gold_region", panel)
    region = scan_parquet(spark, paths.gold_region).where(F.col(panel.period).isin(years))
    write_gold(region, paths.gold_trends, "gold_trends", panel)
    _note_unfinished(spark, paths, [])
    return years


def _unfinished_years(spark: SparkSession, paths: LayerPaths) -> set[int]:
    """Years that a stopped refresh was about to rewrite: those of the newest note."""
    notes = scan_optional(spark, paths.unfinished)
    if notes is None:
        return set()
    newest = notes.agg(F.max(F.struct("noted_at", "years"))).first()[0]
    return set(newest["years"]) if newest else set()


def _note_unfinished(spark: SparkSession, paths: LayerPaths, years: list[int]) -> None:
    """Add a note; earlier ones stay, so a stop while writing it loses nothing."""
    note = spark.createDataFrame([(time.time_ns(), years)], "noted_at long, years array<int>")
    note.coalesce(1).write.mode("append").parquet(paths.unfinished)


def build_gold_from(
    spark: SparkSession, silver: DataFrame, paths: LayerPaths, panel: Panel = CARBON_PANEL, tasks: int | None = None
) -> None:
    """Write the three gold tables from a silver DataFrame (its own label lookup), its rows dealt among ``tasks``."""
    cube = stash(panel_cube(silver, panel, tasks), "cube")
    lookup = lookup_from_cube(cube, panel)
    write_gold(entity_means_from_cube(cube, lookup, panel), paths.gold_country, "gold_country", panel)
    write_gold(group_means_from_cube(cube, lookup, panel), paths.gold_region, "gold_region", panel)
    write_gold(scan_parquet(spark, paths.gold_region), paths.gold_trends, "gold_trends", panel)


def write_quarantine(layers: PanelLayers, path: str) -> dict[str, int]:
    """Store the dropped lines with their reasons; returns the number of lines per reason.

    The counts are read back from the stored table, so the landed lines are classified once.
    """
    layers.quarantine().write.mode("overwrite").parquet(path)
    stored = scan_parquet(layers.landed.area_reports.sparkSession, path)
    counts = stored.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    return {r["reason"]: r["rows"] for r in counts.collect()}


def write_file_status(landed: Landed, status_path: str, quarantine_path: str, rules: CleaningRules = CARBON_RULES) -> WriteReport:
    """Store the per-file checks, then set aside the landed lines of rejected files.

    The rejected lines are selected by a semi-join with the stored status table's rejected files.
    """
    spark = landed.area_reports.sparkSession
    status = validate_files(landed.release_files, landed.releases, landed.area_reports, rules)
    observed, obs = observe_rows(status, "file_status")
    observed.write.mode("overwrite").parquet(status_path)
    rejected = scan_parquet(spark, status_path).where(F.col("status") == "rejected").select("file_id")
    lines = landed.area_reports.join(rejected, "file_id", "left_semi").withColumn("reason", F.lit("rejected_file"))
    lines.write.mode("overwrite").parquet(quarantine_path)
    return WriteReport(status_path, obs.get)


def upsert_current(table: Editions, rows: DataFrame, panel: Panel = CARBON_PANEL) -> None:
    """Merge the versions in ``rows`` into the stored current table, keyed by ``(key, period)``.

    ``rows`` are silver rows with release precedence columns. They are first reduced to their own
    latest version per cell; the stored years they touch (a list bounded by the year range) are
    merged with them, keeping the version of highest precedence, and only those years are replaced.
    Merging the same rows again leaves the table unchanged.
    """
    latest = latest_versions(rows, panel, _carried(panel))
    if table.read() is None:
        table.replace(latest)
        return
    incoming = stash(latest, "incoming")
    existing = table.read(values=table.partition_values(incoming))
    table.replace(upsert_latest(existing, incoming, panel))


def _carried(panel: Panel) -> list[str]:
    return [panel.label, *panel.measure_names, panel.group, "file_id", "line_number"]


def publication_month() -> Column:
    """The month of ``published_at`` as text, for partitions that hold whole releases."""
    return F.coalesce(F.date_format("published_at", "yyyy-MM"), F.lit("unpublished"))


def withdraw_release(release_id: int, silver: Editions, current: Editions, panel: Panel = CARBON_PANEL) -> None:
    """Take one release out of stored silver and the current panel.

    Stored silver needs the release precedence columns. Only partitions with rows of the release are written
    anew: few if silver is partitioned by :func:`publication_month`, almost all if by year, as a release re-sends
    whole histories. Only cells that it had supplied are looked up again among the remaining rows. Each table
    changes all at once, so the job can stop at any point and start again.
    """
    is_gone = F.col("release_id").eqNullSafe(F.lit(release_id))
    touched = silver.partition_values(silver.read().where(is_gone))
    if touched:
        silver.replace(silver.read(values=touched).where(~is_gone), touched)
    # Stored, so that the planner sees how few cells there are and leaves silver where it is.
    supplied = stash(current.read().where(is_gone).select(panel.key, panel.period), "supplied-cells")
    years = current.partition_values(supplied)
    if not years:
        return
    remaining = silver.read(values=years if silver.by == current.by else None)
    published = remaining.where(F.col("published_at").isNotNull())
    restored = latest_versions(published.join(supplied, [panel.key, panel.period], "left_semi"), panel, _carried(panel))
    current.replace(current.read(values=years).where(~is_gone).unionByName(restored), years)


__all__ = [
    "IncrementalSilver",
    "append_silver_rows",
    "build_gold_from",
    "files_landed",
    "publication_month",
    "upsert_current",
    "write_file_status",
    "write_quarantine",
    "refresh_all_layers",
    "refresh_gold_years",
    "refresh_silver",
    "silver_of_files",
    "withdraw_release",
]
