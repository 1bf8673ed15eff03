"""Checks on deliveries: file acceptance and line counts, landing delays and landing volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.cleaning import header_checks
from panelkit.spec import CARBON_RULES, CleaningRules


def landed_line_counts(area_reports: DataFrame) -> DataFrame:
    """Per file: distinct line numbers landed and landed rows beyond those (repeats).

    Lines are first counted per ``(file_id, line_number)``, a partial aggregate, so the distinct
    count costs no second pass over the rows.
    """
    per_line = area_reports.groupBy("file_id", "line_number").agg(F.count(F.lit(1)).alias("_n"))
    return per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("landed_lines"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_lines"),
    )


def validate_files(
    release_files: DataFrame,
    releases: DataFrame,
    area_reports: DataFrame,
    rules: CleaningRules = CARBON_RULES,
) -> DataFrame:
    """One row per delivered file: header check, known release, declared against landed lines,
    repeated lines and the acceptance status (accepted exactly when the header is)."""
    checked = header_checks(release_files, rules)
    known = releases.select("release_id").distinct().withColumn("release_known", F.lit(True))
    counts = landed_line_counts(area_reports)
    joined = checked.join(known, "release_id", "left").join(counts, "file_id", "left")
    landed = F.coalesce(F.col("landed_lines"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_id",
        "release_id",
        "header_ok",
        "missing_headers",
        F.coalesce(F.col("release_known"), F.lit(False)).alias("release_known"),
        "declared_rows",
        landed.alias("landed_lines"),
        F.coalesce(F.col("repeated_lines"), F.lit(0)).cast("bigint").alias("repeated_lines"),
        F.when(F.col("declared_rows").isNotNull(), F.col("declared_rows") == landed).alias(
            "count_matches"
        ),
        F.when(F.col("header_ok"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
    )


def later_minimum(df: DataFrame, order: str, value: str, name: str, bucket: str = "day") -> DataFrame:
    """Add ``name``: the minimum of ``value`` over rows whose timestamp ``order`` is strictly
    greater.

    A suffix minimum over a total order, computed without moving all rows into one task: rows
    are reduced to one per distinct ``order`` (an aggregate), then split by a fixed time bucket
    (``date_trunc(bucket, order)``). Within a bucket a window takes the minimum of the later
    rows; across buckets, a window over the bucket minima (one row per bucket, bounded by the
    time range) gives the minimum of all later buckets. Every step is a deterministic function
    of the data, so recomputing any part agrees.
    """
    per_key = (
        df.groupBy(order)
        .agg(F.min(value).alias("_m"))
        .withColumn("_bucket", F.date_trunc(bucket, F.col(order)))
    )
    after = Window.partitionBy("_bucket").orderBy(order).rowsBetween(1, Window.unboundedFollowing)
    local = per_key.withColumn("_local", F.min("_m").over(after))
    buckets = per_key.groupBy("_bucket").agg(F.min("_m").alias("_bucket_min"))
    later_buckets = Window.orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
    bucket_after = buckets.select("_bucket", F.min("_bucket_min").over(later_buckets).alias("_after"))
    mins = local.join(bucket_after, "_bucket", "inner").select(
        order, F.least(F.col("_local"), F.col("_after")).alias(name)
    )
    return df.join(mins, order, "left")


def release_lateness(release_files: DataFrame, releases: DataFrame) -> DataFrame:
    """Per file of a known release: publication and landing time, delay in seconds, and whether
    a file of a later-published release landed before it."""
    files = release_files.select("file_id", "release_id", "landed_at").join(
        releases.select("release_id", "published_at"), "release_id", "inner"
    )
    with_later = later_minimum(files, "published_at", "landed_at", "_later_landed")
    delay = F.timestamp_diff("MICROSECOND", F.col("published_at"), F.col("landed_at")) / 1e6
    return with_later.select(
        "file_id",
        "release_id",
        "published_at",
        "landed_at",
        delay.cast("double").alias("delay_seconds"),
        F.coalesce(F.col("_later_landed") < F.col("landed_at"), F.lit(False)).alias(
            "landed_out_of_order"
        ),
    )


def landing_volume(area_reports: DataFrame, release_files: DataFrame) -> DataFrame:
    """Per landing date of known files: files with rows that day and landed rows (repeats counted)."""
    files = release_files.select("file_id", F.to_date("landed_at").alias("landing_date"))
    per_file = area_reports.groupBy("file_id").agg(F.count(F.lit(1)).alias("_lines"))
    return (
        per_file.join(files, "file_id", "inner")
        .groupBy("landing_date")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("_lines").alias("lines"))
    )
