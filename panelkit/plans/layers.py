"""The medallion layers: bronze (landed text), silver (clean panel), gold (aggregates).

:class:`PanelLayers` builds each layer from the landed tables, so a report over gold compiles
into one plan from the scan of the landed lines to the result, with filters and column pruning
reaching the Parquet scan. The ``write_*`` jobs store a layer and return what was written,
counting rows with an ``Observation`` during the write instead of a second action.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.aggregates import (
    entity_means_from_cube,
    group_means_from_cube,
    lookup_from_cube,
    panel_cube,
)
from panelkit.operators.cleaning import (
    accepted_files,
    check_required_columns,
    classify_landed,
    quarantined_rows,
    silver_rows,
)
from panelkit.operators.labels import backfill_attribute
from panelkit.sources.sinks import stash, write_partitions, write_snapshot
from panelkit.sources.tables import Landed, scan_parquet
from panelkit.spec import CARBON_PANEL, CARBON_RULES, RAW_COLUMNS, CleaningRules, Panel


LINES_PER_TASK = 500_000


class PanelLayers:
    """Layers of one landed delivery set, built on demand.

    Silver and the quarantine are lazy. The gold tables and the label lookup all derive from the
    cube of sums and counts per ``(period, label, key, group)``, built once per instance. A plan
    that reads gold in several branches would scan the landed table once per branch, so such plans
    ask for ``store_cube``: the cube is then written once to the shared work folder and every
    branch reads it.
    """

    def __init__(
        self,
        landed: Landed,
        rules: CleaningRules = CARBON_RULES,
        panel: Panel = CARBON_PANEL,
        store_cube: bool = False,
    ) -> None:
        self.landed = landed
        self.rules = rules
        self.panel = panel
        self.store_cube = store_cube

    def classified(self, with_release: bool = False) -> DataFrame:
        """Every landed line, parsed, with the reason it is dropped (null when kept).

        With ``with_release`` each line also carries its file's ``release_id``, ``landed_at`` and
        the release's ``published_at`` (null for a release missing from the releases table); the
        release is joined to the files first, so the landed lines are joined only once.
        """
        if with_release:
            files = self.published_files
        else:
            files = accepted_files(self.landed.release_files, self.rules).select("file_id")
        return classify_landed(self.landed.area_reports, files, self.rules, self.panel)

    @cached_property
    def published_files(self) -> DataFrame:
        """Accepted files with their release's ``published_at``, written once.

        The planner takes a join for far larger than it is, and would then shuffle all landed lines to meet it.
        Of a stored table it knows the size.
        """
        releases = self.landed.releases.select("release_id", "published_at")
        files = accepted_files(self.landed.release_files, self.rules)
        return stash(files.join(releases, "release_id", "left"), "published-files")

    def silver(self) -> DataFrame:
        """The silver panel rows (see :func:`panelkit.operators.cleaning.silver_rows`)."""
        return silver_rows(self.classified(), self.rules, self.panel)

    def silver_with_release(self) -> DataFrame:
        """Silver rows plus ``release_id``, ``landed_at`` and ``published_at``."""
        return silver_rows(
            self.classified(with_release=True),
            self.rules,
            self.panel,
            extra=["release_id", "landed_at", "published_at"],
        )

    def quarantine(self) -> DataFrame:
        """Landed lines silver drops, raw columns unchanged, with the first failing check."""
        return quarantined_rows(self.classified(), RAW_COLUMNS)

    @cached_property
    def cube(self) -> DataFrame:
        cube = panel_cube(self.silver(), self.panel, self.tasks)
        return stash(cube, "cube") if self.store_cube else cube

    @cached_property
    def tasks(self) -> int:
        """Among how many tasks lines and codes are dealt: more for more landed lines, so that none needs more memory."""
        lines = self.landed.area_reports
        return max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))

    def lookup(self) -> DataFrame:
        """Distinct labelled ``(key, group)`` pairs."""
        return lookup_from_cube(self.cube, self.panel)

    def backfilled(self) -> DataFrame:
        return backfill_attribute(self.silver(), self.lookup(), self.panel)

    def country_gold(self) -> DataFrame:
        return entity_means_from_cube(self.cube, None, self.panel, self.tasks)

    def stored_country_gold(self) -> DataFrame:
        """Country gold written once, for plans that rank or join on its means.

        Sums of doubles depend on the order of their rows, so two branches that each compute a mean may
        differ in the last bit; branches that read it from storage cannot.
        """
        return stash(self.country_gold(), "country-gold")

    def region_gold(self) -> DataFrame:
        return group_means_from_cube(self.cube, None, self.panel, self.tasks)


@dataclass
class WriteReport:
    """What a write job stored: its path, the metrics observed during the write."""

    path: str
    metrics: dict = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return int(self.metrics.get("rows", 0))


def observe_rows(df: DataFrame, name: str, *extra) -> tuple[DataFrame, Observation]:
    """``df`` with a row count (and ``extra`` aggregates) observed as it is consumed."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), *extra), obs


def write_bronze(area_reports: DataFrame, path: str, required: list[str] | None = None) -> WriteReport:
    """Land delivered rows unchanged as the bronze table, after checking required columns.

    Extra columns are kept; repeated rows stay repeated. The whole table is replaced.
    """
    check_required_columns(area_reports, required or CARBON_RULES.required_raw)
    observed, obs = observe_rows(area_reports, "bronze")
    write_snapshot(observed, path)
    return WriteReport(path, {**obs.get, "schema": area_reports.schema.simpleString()})


def write_silver(silver: DataFrame, path: str, panel: Panel = CARBON_PANEL) -> WriteReport:
    """Store silver partitioned by period, replacing only the periods present.

    Row count and period range are observed during the write.
    """
    observed, obs = observe_rows(
        silver,
        "silver",
        F.min(panel.period).alias("min_year"),
        F.max(panel.period).alias("max_year"),
    )
    write_partitions(observed, path, panel.period)
    return WriteReport(path, obs.get)


def write_gold(gold: DataFrame, path: str, name: str, panel: Panel = CARBON_PANEL) -> WriteReport:
    """Store a gold table partitioned by period, replacing only the periods present."""
    observed, obs = observe_rows(gold, name)
    write_partitions(observed, path, panel.period)
    return WriteReport(path, obs.get)


@dataclass
class LayerPaths:
    """Where each layer lives under one root folder."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/area_reports"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/carbon_intensity"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/silver/quarantine"

    @property
    def current(self) -> str:
        return f"{self.root}/silver/current_panel"

    @property
    def gold_country(self) -> str:
        return f"{self.root}/gold/carbon_by_country"

    @property
    def gold_region(self) -> str:
        return f"{self.root}/gold/carbon_by_region"

    @property
    def gold_trends(self) -> str:
        return f"{self.root}/gold/carbon_trends"

    @property
    def unfinished(self) -> str:
        """Notes of the years that a gold refresh is rewriting."""
        return f"{self.root}/gold/unfinished_years"


def write_gold_tables(
    spark: SparkSession, silver_path: str, paths: LayerPaths, panel: Panel = CARBON_PANEL
) -> dict[str, WriteReport]:
    """Build the three gold tables from stored silver.

    Silver is reduced once to the cube of sums and counts; the cube is stored in the shared
    folder (so the three writes do not rescan silver and a lost executor does not force a
    recompute from the rows), and both gold tables are built from it. The trends table holds
    the region table's rows under its own name.
    """
    silver = scan_parquet(spark, silver_path)
    cube = stash(panel_cube(silver, panel), "cube")
    lookup = lookup_from_cube(cube, panel)
    reports = {
        "gold_country": write_gold(
            entity_means_from_cube(cube, lookup, panel), paths.gold_country, "gold_country", panel
        ),
        "gold_region": write_gold(
            group_means_from_cube(cube, lookup, panel), paths.gold_region, "gold_region", panel
        ),
    }
    region = scan_parquet(spark, paths.gold_region)
    reports["gold_trends"] = write_gold(region, paths.gold_trends, "gold_trends", panel)
    return reports
