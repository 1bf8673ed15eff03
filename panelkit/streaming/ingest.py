"""Structured Streaming over landed lines as files arrive.

Landed lines stream from a landing folder of Parquet files. Each micro-batch opens the delivered-file
and release tables anew, so files registered while a stream runs are known to the next batch.

A batch writes what it adds into a folder of its own, ``batch_id=N``. When a batch is repeated after
a stop it replaces just that folder, so nothing is lost or counted twice, whichever step the stop
hit. Readers combine the batches: their rows and sums add up. The current panel is one table, merged anew
with each batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panelkit.operators.aggregates import group_means_from_cube, lookup_from_cube, panel_cube
from panelkit.operators.cleaning import accepted_files, classify_landed, quarantined_rows, silver_rows
from panelkit.plans.jobs import upsert_current
from panelkit.sources.editions import Editions
from panelkit.sources.sinks import stash, write_partitions
from panelkit.sources.tables import Landed
from panelkit.spec import CARBON_PANEL, CARBON_RULES, RAW_COLUMNS, CleaningRules, Panel

# Opens the landed tables as they are now.
OpenTables = Callable[[], Landed]

# Schema of landed lines: two ids, then the delivered text of each column.
LANDED_SCHEMA = StructType(
    [StructField("file_id", LongType()), StructField("line_number", LongType())]
    + [StructField(c, StringType()) for c in RAW_COLUMNS[2:]]
)


def landed_stream(
    spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Landed lines as a stream over the Parquet files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _start(
    stream: DataFrame, store: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _write_batch(rows: DataFrame, path: str, batch_id: int, by: list[str] | None = None) -> None:
    """Store a batch's rows in its own folder, replacing what an earlier attempt left there."""
    rows.write.mode("overwrite").partitionBy(*(by or [])).parquet(f"{path}/batch_id={batch_id}")


def start_silver_ingest(
    stream: DataFrame,
    open_tables: OpenTables,
    silver_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = False,
    rules: CleaningRules = CARBON_RULES,
    panel: Panel = CARBON_PANEL,
) -> StreamingQuery:
    """Clean arriving lines into silver (by batch and year) and set dropped lines aside.

    Each line is parsed once; both outputs are written from the cached classification.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        files = accepted_files(open_tables().release_files, rules).select("file_id")
        classified = classify_landed(batch, files, rules, panel).persist()
        try:
            _write_batch(silver_rows(classified, rules, panel), silver_path, batch_id, [panel.period])
            _write_batch(quarantined_rows(classified, RAW_COLUMNS), quarantine_path, batch_id)
        finally:
            classified.unpersist()

    return _start(stream, store, checkpoint, available_now)


def start_current_panel(
    stream: DataFrame,
    open_tables: OpenTables,
    table: Editions,
    checkpoint: str,
    available_now: bool = False,
    rules: CleaningRules = CARBON_RULES,
    panel: Panel = CARBON_PANEL,
) -> StreamingQuery:
    """Merge each batch into the stored current panel, of which only the years it touches are written anew.

    Versions are compared by publication, so a late-landing older release never wins, and a repeated
    batch changes nothing.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        landed = open_tables()
        releases = landed.releases.select("release_id", "published_at")
        published = accepted_files(landed.release_files, rules).join(releases, "release_id")
        # Stored, so that the planner sees how small the table is and need not shuffle the lines to meet it.
        files = stash(published.select("file_id", "release_id", "published_at"), "published-files")
        classified = classify_landed(batch, files, rules, panel)
        upsert_current(table, silver_rows(classified, rules, panel, extra=["release_id", "published_at"]), panel)

    return _start(stream, store, checkpoint, available_now)


@dataclass
class RegionMeansTables:
    """Tables of the streaming region means: cube rows by batch, and the gold table."""

    root: str

    @property
    def cube(self) -> str:
        return f"{self.root}/state/cube"

    @property
    def region_gold(self) -> str:
        return f"{self.root}/gold/carbon_by_region"


def start_region_means(
    stream: DataFrame,
    open_tables: OpenTables,
    tables: RegionMeansTables,
    checkpoint: str,
    available_now: bool = False,
    rules: CleaningRules = CARBON_RULES,
    panel: Panel = CARBON_PANEL,
) -> StreamingQuery:
    """Maintain the region gold table as lines arrive.

    Each batch stores its sums and counts per ``(period, label, key, group)``, then recomputes the
    gold years it touches: its own years, and every year of a code that it labels for the first time.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        files = accepted_files(open_tables().release_files, rules).select("file_id")
        silver = silver_rows(classify_landed(batch, files, rules, panel), rules, panel)
        _write_batch(panel_cube(silver, panel), tables.cube, batch_id)
        _refresh_gold(batch.sparkSession, tables, batch_id, panel)

    return _start(stream, store, checkpoint, available_now)


def _refresh_gold(spark: SparkSession, tables: RegionMeansTables, batch_id: int, panel: Panel) -> None:
    """Recompute the gold years that a stored batch touches from the cube rows of all batches.

    What was known before is read off the earlier batches, so a repeated batch finds the same years.
    """
    cube = spark.read.parquet(tables.cube)
    added = cube.where(F.col("batch_id") == batch_id)
    known = lookup_from_cube(cube.where(F.col("batch_id") < batch_id), panel)
    relabelled = lookup_from_cube(added, panel).join(known, [panel.key, panel.group], "left_anti")
    older = cube.join(relabelled.select(panel.key).distinct(), panel.key, "left_semi")
    # At most one value per accepted year.
    years = [r[0] for r in added.select(panel.period).union(older.select(panel.period)).distinct().collect()]
    affected = cube.where(F.col(panel.period).isin(years)).drop("batch_id")
    gold = group_means_from_cube(affected, lookup_from_cube(cube, panel), panel)
    write_partitions(gold, tables.region_gold, panel.period)


def start_landing_volume(
    stream: DataFrame,
    open_tables: OpenTables,
    counts_path: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Count landed lines per file and landing day as lines arrive (unknown files ignored).

    :func:`landing_volume_from` turns the counts of all batches into files and lines per day.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        files = open_tables().release_files.select("file_id", F.to_date("landed_at").alias("landing_date"))
        counts = batch.join(files, "file_id").groupBy("landing_date", "file_id").agg(F.count("*").alias("lines"))
        _write_batch(counts, counts_path, batch_id)

    return _start(stream, store, checkpoint, available_now)


def landing_volume_from(counts: DataFrame) -> DataFrame:
    """Files and lines per landing day from the stored counts per batch and file."""
    per_file = counts.groupBy("landing_date", "file_id").agg(F.sum("lines").alias("lines"))
    return per_file.groupBy("landing_date").agg(F.count("*").alias("files"), F.sum("lines").alias("lines"))
