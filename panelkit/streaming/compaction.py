"""Merges the small files that a stream leaves batch by batch, while others read the table and it grows on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.editions import Editions

FILE_BYTES = 128 << 20
LAST_BATCH = "merged_until"


class StreamedTable:
    """Batches that a stream writes to folders ``batch_id=N``, and the table of those merged already."""

    def __init__(self, spark: SparkSession, batches_path: str, merged_path: str, by: str = "year"):
        self.spark, self.batches_path, self.by = spark, batches_path, by
        self.merged = Editions(spark, merged_path, by)

    def _batches(self, after: int) -> DataFrame:
        return self.spark.read.parquet(self.batches_path).where(F.col("batch_id") > after)

    def read(self) -> DataFrame:
        """All rows, each exactly once: the merged ones and those of later batches."""
        state = self.merged.state()
        later = self._batches(state["notes"].get(LAST_BATCH, -1)).drop("batch_id")
        merged = self.merged.read(state)
        return later if merged is None else merged.unionByName(later)

    def _last_whole_batch(self) -> int:
        """The newest batch whose files are all in place."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.batches_path}/batch_id=*/_SUCCESS")
        files = path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        found = (entry.getPath().getParent().getName() for entry in files.globStatus(path))
        return max((int(name.removeprefix("batch_id=")) for name in found), default=-1)

    def compact(self, file_bytes: int = FILE_BYTES) -> int:
        """Merge new batches into files of one to two times ``file_bytes``; returns how many partitions changed.

        A partition that has less keeps one smaller file, which the next run takes up again. Larger files
        are never rewritten. Readers see the merged files once all of them are complete.
        """
        state, last = self.merged.state(), self._last_whole_batch()
        before = state["notes"].get(LAST_BATCH, -1)
        if last <= before:
            return 0
        new = self._batches(before).where(F.col("batch_id") <= last)
        files = new.select(self.by, "_metadata.file_path", "_metadata.file_size").distinct()
        sizes = {str(value): size for value, size in files.groupBy(self.by).agg(F.sum("file_size")).collect()}
        folders = {value: state["folders"].get(value, []) for value in sizes}
        small = {value: [f for f in found if f[1] < file_bytes] for value, found in folders.items()}
        rows = [new.drop("batch_id")]
        if any(small.values()):
            rows.append(self.merged.read(state | {"folders": small}))
        whole = reduce(DataFrame.unionByName, rows)
        parts = {value: max(1, (size + sum(f[1] for f in small[value])) // file_bytes) for value, size in sizes.items()}
        stored = self.merged.store(self._dealt(whole, parts)) if sizes else {}
        kept = {value: [f for f in found if f[1] >= file_bytes] for value, found in folders.items()}
        self.merged.switch({value: kept[value] + stored[value] for value in stored}, whole.schema, {LAST_BATCH: last})
        return len(stored)

    def _dealt(self, rows: DataFrame, parts: dict[str, int]) -> DataFrame:
        """Rows of each partition value dealt out to as many tasks as it shall have files."""
        numbers = F.create_map(*(F.lit(x) for pair in parts.items() for x in pair))
        share = F.pmod(F.xxhash64(*rows.columns), numbers[F.col(self.by).cast("string")])
        return rows.withColumn("_share", share).repartition(sum(parts.values()), self.by, "_share").drop("_share")
