"""Writing layer tables.

Snapshots replace a whole table. Partitioned tables replace only the partitions present in the
written DataFrame (dynamic partition overwrite, set on the writer so the session is untouched);
partitions absent from it keep their old files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelkit.session import fresh_dir


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the whole Parquet table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_partitions(df: DataFrame, path: str, by: list[str] | str) -> None:
    """Replace only the ``by`` partitions present in ``df``.

    Rows are rebalanced on the partition columns first, so each partition is written by a few
    tasks as a few files, instead of every task writing a small file into every partition.
    """
    cols = [by] if isinstance(by, str) else list(by)
    (
        df.hint("rebalance", *cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def append_partitions(df: DataFrame, path: str, by: list[str] | str) -> None:
    """Add ``df``'s rows to a partitioned table, keeping every existing file."""
    cols = [by] if isinstance(by, str) else list(by)
    df.hint("rebalance", *cols).write.mode("append").partitionBy(*cols).parquet(path)


def stash(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a new folder under the shared work folder and
    return the table read back.

    This cuts the lineage: later reads (several branches of a plan, or an overwrite of a table
    ``df`` was read from) use the stored rows and never recompute or re-read ``df``'s inputs.
    Unlike an RDD checkpoint, the plan runs once.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
