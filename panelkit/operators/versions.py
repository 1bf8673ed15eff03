"""Versions of panel cells across releases.

Every release re-sends the whole known history, so one ``(key, period)`` cell arrives many times.
Releases are ordered by publication time (ties by release id); within a release the line with
the greatest ``(file_id, line_number)`` is that release's version of a cell. Landing order plays
no part, so a late-landing old release never overrides a newer one.

All "latest" and "first" picks are ``max``/``min`` over structs whose leading fields are the
precedence: aggregates that combine inside each task before shuffling, so a cell re-sent by
every release (a hot key) never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.sources.sinks import stash
from panelkit.spec import CARBON_PANEL, Panel

PRECEDENCE = ["published_at", "release_id", "file_id", "line_number"]


def latest_versions(
    rows: DataFrame, panel: Panel = CARBON_PANEL, carry: list[str] | None = None
) -> DataFrame:
    """One row per ``(key, period)``: the values of the version with the highest precedence.

    ``rows`` need the precedence columns. Columns: key, period, ``carry`` (default label,
    measures, group), ``release_id``, ``published_at``.
    """
    carry = carry or [panel.label, *panel.measure_names, panel.group]
    packed = F.struct(*[F.col(c) for c in PRECEDENCE + [c for c in carry if c not in PRECEDENCE]])
    best = rows.groupBy(panel.key, panel.period).agg(F.max(packed).alias("_v"))
    return best.select(
        panel.key,
        panel.period,
        *[F.col(f"_v.{c}").alias(c) for c in carry],
        F.col("_v.release_id").alias("release_id"),
        F.col("_v.published_at").alias("published_at"),
    )


def current_with_labels(rows: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """The current version of each cell with published versions, and its code's labels.

    ``rows`` are all silver rows with ``published_at`` (null for files of unknown releases).
    One aggregate per ``(key, period)`` picks the latest published version and collects the
    cell's labels from every row, published or not; a window over each key's cells (bounded by
    the number of periods) unions them into ``_labels``, the code's sorted distinct labels. One
    scan of the rows serves both the versions and the labels.
    """
    carry = [panel.label, *panel.measure_names, panel.group]
    published = F.col("published_at").isNotNull()
    packed = F.when(published, F.struct(*[F.col(c) for c in PRECEDENCE + carry]))
    labelled_group = F.when(F.col(panel.group) != F.lit(panel.unknown_group), F.col(panel.group))
    cells = rows.groupBy(panel.key, panel.period).agg(
        F.max(packed).alias("_v"), F.collect_set(labelled_group).alias("_cell_labels")
    )
    key_labels = F.collect_list("_cell_labels").over(Window.partitionBy(panel.key))
    labelled = cells.withColumn("_labels", F.array_sort(F.array_distinct(F.flatten(key_labels))))
    return labelled.where(F.col("_v").isNotNull()).select(
        panel.key,
        panel.period,
        *[F.col(f"_v.{c}").alias(c) for c in carry],
        F.col("_v.release_id").alias("release_id"),
        F.col("_v.published_at").alias("published_at"),
        "_labels",
    )


def current_entity_gold(current: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Entity gold over the current panel: each current cell under each label of its code.

    A cell has one current row, so each ``(period, label, key, group)`` has one pair and its
    means are that row's values.
    """
    return current.select(
        panel.label,
        panel.key,
        F.explode("_labels").alias(panel.group),
        *[F.col(m).alias(panel.mean_of(m)) for m in panel.measure_names],
        panel.period,
    )


def current_group_gold(current: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Group gold over the current panel: means over the paired current cells of each group and
    period, and the number of distinct codes (one cell per code and period, so a count)."""
    paired = current.select(
        panel.key, panel.period, F.explode("_labels").alias(panel.group), *panel.measure_names
    )
    return paired.groupBy(panel.period, panel.group).agg(
        *[F.avg(m).alias(panel.mean_of(m)) for m in panel.measure_names],
        F.count(F.lit(1)).alias("countries_count"),
    ).select(panel.group, *[panel.mean_of(m) for m in panel.measure_names], "countries_count", panel.period)


def group_means_by_vintage(rows: DataFrame, vintages: list[int], panel: Panel = CARBON_PANEL) -> DataFrame:
    """Group means per period as they were known at the end of each publication year.

    ``rows`` are all silver rows with ``published_at`` (null for files of unknown releases), which
    only lend their labels. A version counts from its publication year up to the next one that
    brings the cell again, so each cell's releases are read once for all vintages.
    """
    packed = F.struct(*PRECEDENCE, *panel.measure_names)
    labelled = F.when(F.col(panel.group) != panel.unknown_group, F.col(panel.group))
    latest = rows.groupBy(panel.key, panel.period, F.year("published_at").alias("since")).agg(
        F.max(packed).alias("version"), F.collect_set(labelled).alias("labels")
    )
    values = [F.col(f"version.{m}").alias(m) for m in panel.measure_names]
    cells = stash(latest.select(panel.key, panel.period, "since", "labels", *values), "cell-vintages")
    lookup = cells.select(panel.key, F.explode("labels").alias(panel.group)).distinct()
    following = F.lead("since").over(Window.partitionBy(panel.key, panel.period).orderBy("since"))
    spans = cells.where("since is not null").withColumn("until", following)
    holds = F.filter(
        F.array(*map(F.lit, vintages)).cast("array<int>"),
        lambda v: (v >= F.col("since")) & (F.col("until").isNull() | (v < F.col("until"))),
    )
    known = spans.select(panel.key, panel.period, *panel.measure_names, F.explode(holds).alias("vintage"))
    return known.join(lookup, panel.key).groupBy("vintage", panel.period, panel.group).agg(
        *(F.avg(m).alias(panel.mean_of(m)) for m in panel.measure_names),
        F.count("*").alias("countries_count"),  # a code has one cell per vintage, period and group
    )


def upsert_latest(
    current: DataFrame, incoming: DataFrame, panel: Panel = CARBON_PANEL
) -> DataFrame:
    """Merge incoming versions into a current table keyed by ``(key, period)``.

    ``incoming`` rows carry the precedence columns; the current table keeps ``release_id`` and
    ``published_at`` plus the file position of its version (``file_id``, ``line_number``). The
    result is the latest of both per key, so applying the same rows again changes nothing.
    """
    cols = [panel.key, panel.period, panel.label, *panel.measure_names, panel.group, *PRECEDENCE]
    merged = current.select(*cols).unionByName(incoming.select(*cols))
    carry = [panel.label, *panel.measure_names, panel.group, "file_id", "line_number"]
    latest = latest_versions(merged, panel, carry)
    return latest.select(*cols)


def release_versions(rows: DataFrame, panel: Panel = CARBON_PANEL, bucket: str | None = None) -> DataFrame:
    """One row per ``(key, period, release)``: that release's version of the cell.

    The version is the release's line with the greatest ``(file_id, line_number)``. With a ``bucket`` (``"day"``)
    the rows are dealt by cell and publication bucket and keep it as ``_bucket``, so that
    :func:`previous_versions` finds them in place and does not shuffle them again.
    """
    keys = [panel.key, panel.period]
    if bucket:
        keys.append("_bucket")
        rows = rows.withColumn("_bucket", F.date_trunc(bucket, "published_at")).repartition(*keys)
    packed = F.struct("file_id", "line_number", *panel.measure_names)
    per_release = rows.groupBy(*keys, "release_id").agg(
        F.max(packed).alias("_v"), F.max("published_at").alias("published_at")
    )
    return per_release.select(
        *keys,
        "release_id",
        "published_at",
        *[F.col(f"_v.{m}").alias(m) for m in panel.measure_names],
    )


def revision_summary(versions: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Per cell: releases holding it, first and latest intensity and the revision in percent."""
    i = panel.intensity
    order = F.struct("published_at", "release_id", F.col(i).alias("v"))
    summary = versions.groupBy(panel.key, panel.period).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
    )
    first, latest = F.col("_first.v"), F.col("_last.v")
    return summary.select(
        panel.key,
        panel.period,
        "versions",
        first.alias(f"first_{i}"),
        latest.alias(f"latest_{i}"),
        F.when(first != 0, (latest - first) / first * 100).alias("revision_pct"),
    )


def previous_versions(
    versions: DataFrame, panel: Panel = CARBON_PANEL, bucket: str = "day"
) -> DataFrame:
    """Attach to each release's version of a cell the version of the latest earlier release.

    A cell re-sent by every release has as many versions as there are releases, so one window
    over a whole cell could hold a large share of all rows. The versions are split into time
    buckets of publication (``date_trunc(bucket)``): ``lag`` runs within ``(cell, bucket)``. Only a
    bucket's first version is left without a previous one. It is the last of the nearest earlier
    bucket, found by a second ``lag`` over the first and last versions of the cell's buckets.
    Adds ``_prev`` (struct of the measures, null when there is no earlier release).
    """
    cell = [panel.key, panel.period]
    order = ["published_at", "release_id"]
    values = F.struct(*panel.measure_names)
    if "_bucket" not in versions.columns:
        versions = versions.withColumn("_bucket", F.date_trunc(bucket, "published_at"))
    in_bucket = Window.partitionBy(*cell, "_bucket").orderBy(*order)
    marked = versions.select(
        "*", F.lag(values).over(in_bucket).alias("_prev"), F.lead("release_id").over(in_bucket).isNull().alias("_is_last")
    )
    marked = stash(marked.drop("_bucket"), "release-versions")
    across = Window.partitionBy(*cell).orderBy(*order)
    ends = marked.where(F.col("_prev").isNull() | F.col("_is_last"))
    first = ends.withColumn("_before", F.lag(values).over(across)).where(F.col("_prev").isNull())
    return (
        marked.where(F.col("_prev").isNotNull())
        .unionByName(first.withColumn("_prev", F.col("_before")).drop("_before"))
        .drop("_is_last")
    )


def release_change_counts(versions: DataFrame, panel: Panel = CARBON_PANEL) -> DataFrame:
    """Per release: cells it holds, and how many are new, revised or re-sent unchanged.

    A cell is new when no earlier release holds it, revised when any measure differs from the
    latest earlier release's version, unchanged otherwise.
    """
    with_prev = previous_versions(versions, panel)
    differs = F.lit(False)
    for m in panel.measure_names:
        differs = differs | ~F.col(m).eqNullSafe(F.col(f"_prev.{m}"))
    status = (
        F.when(F.col("_prev").isNull(), F.lit("new"))
        .when(differs, F.lit("revised"))
        .otherwise(F.lit("unchanged"))
    )
    counted = with_prev.withColumn("_status", status).groupBy("release_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum((F.col("_status") == "new").cast("bigint")).alias("new_cells"),
        F.sum((F.col("_status") == "revised").cast("bigint")).alias("revised_cells"),
    )
    return counted.withColumn(
        "unchanged_cells", F.col("cells") - F.col("new_cells") - F.col("revised_cells")
    )
