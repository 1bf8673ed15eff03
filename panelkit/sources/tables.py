"""Reading the landed delivery tables and the layer tables this library writes."""

from __future__ import annotations

import csv
import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelkit.sources.sinks import stash
from panelkit.spec import CARBON_RAW_HEADERS


@dataclass(frozen=True)
class Landed:
    """The three landed delivery tables.

    ``area_reports`` holds one row per landed CSV data line (text as delivered),
    ``release_files`` one row per delivered file and ``releases`` one row per published release.
    """

    area_reports: DataFrame
    release_files: DataFrame
    releases: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Landed":
        """Open ``{root}/{table}.parquet`` for each landed table."""
        return cls(
            area_reports=scan_parquet(spark, f"{root}/area_reports.parquet"),
            release_files=scan_parquet(spark, f"{root}/release_files.parquet"),
            releases=scan_parquet(spark, f"{root}/releases.parquet"),
        )


def scan_delivered_csv(
    spark: SparkSession, path: str, headers: dict[str, str] | None = None, multi_line: bool = True
) -> DataFrame:
    """Read delivered CSV files as landed text, one row per record, with ``file_path``.

    Each file is read by its own header line: columns may stand in any order, be missing (null) or
    additional. Columns whose header is one of ``headers`` (raw name -> header text, default the
    carbon panel's six) take the raw name; other headers are lower-cased with runs of other
    characters turned into ``_`` (``Notes`` becomes ``notes``). Of two columns with one name in a
    file the first counts. Text stays as written; empty text is null.

    A first pass over the files as plain lines finds their headers and stores them. Only the different headers
    reach the driver, so the number of files does not matter. Without ``multi_line`` Spark can split large files, but
    then no field may hold a line break.
    """
    by_header = {text: raw for raw, text in (headers or CARBON_RAW_HEADERS).items()}
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"),
        "value",
    )
    first_lines = stash(lines.groupBy("file_path").agg(F.min_by("value", "place").alias("_header")), "headers")
    different = [row[0] for row in first_lines.select("_header").distinct().orderBy("_header").toLocalIterator()]
    places: dict[str, dict[int, list[int]]] = {name: {} for name in headers or CARBON_RAW_HEADERS}
    width = 1
    for number, header in enumerate(different, 1):
        fields = next(csv.reader([header.lstrip("\ufeff").rstrip("\r")]), [])
        names = [by_header.get(field, _plain_name(field)) for field in fields]
        width = max(width, len(names))
        for name in filter(None, dict.fromkeys(names)):
            places.setdefault(name, {}).setdefault(names.index(name), []).append(number)
    schema = StructType([StructField(f"_c{i}", StringType()) for i in range(width)])
    rows = scan_csv(spark, path, schema, multi_line, nested=True).select("*", F.col("_metadata.file_path").alias("file_path"))

    def value(name: str) -> Column:
        """The field that a row's own header calls ``name``."""
        found = [F.when(F.col("_header").isin(own), F.col(f"_c{i}")) for i, own in places[name].items()]
        return F.nullif(F.coalesce(*found, F.lit(None).cast("string")), F.lit("")).alias(name)

    wanted = [*(headers or CARBON_RAW_HEADERS)]
    others = [name for name in places if name not in wanted]
    number = F.array_position(F.array(*map(F.lit, different)).cast("array<string>"), F.col("_header"))
    files = first_lines.select("file_path", number.alias("_header"))  # rows compare numbers, not whole headers
    return rows.join(files, "file_path").select(*map(value, wanted), "file_path", *map(value, others))


def _plain_name(header: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Open a Parquet table; filters and projections on it reach the scan."""
    return spark.read.parquet(path)


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = True, nested: bool = False
) -> DataFrame:
    """Read CSV files that share one header row.

    With ``schema`` the columns are taken by position; without it every column is read as text under
    its header. Quoted fields may span lines (``notes`` can hold line breaks) unless ``multi_line``
    is off, which lets Spark split large files. ``nested`` includes the files of all folders below ``path``.
    """
    reader = spark.read.option("recursiveFileLookup", nested).option("header", True).option("multiLine", multi_line).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_partitioned(
    spark: SparkSession, path: str, period: str = "year", periods: list[int] | None = None
) -> DataFrame:
    """Open a table stored as ``{period}=N`` directories; the period column is restored last.

    A list of ``periods`` becomes a partition filter, so only those directories are listed
    and read.
    """
    df = spark.read.parquet(path)
    if periods is not None:
        df = df.where(df[period].isin(list(periods)))
    return df


def scan_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """Open a stored table, or return ``None`` when nothing exists at ``path``.

    Only a missing path gives ``None``; a corrupt or unreadable table still raises.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return None
        raise


def _is_missing_path(err: AnalysisException) -> bool:
    condition = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = condition() if condition else None
    if name == "PATH_NOT_FOUND":
        return True
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case column names and strip surrounding white space; inner spaces stay."""
    return df.toDF(*[name.strip().lower() for name in df.columns])
