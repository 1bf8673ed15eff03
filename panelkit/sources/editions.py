"""Tables whose partitions are replaced all at once, while others go on reading them.

New files go beside the old ones. A small list names the folders that make up the table, and a change takes
effect when the next list appears. A reader keeps the files of the list it opened, a job that stops
before its list leaves the table as it was, and partitions that a job does not touch keep their files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Editions:
    """A table under ``root``, partitioned by the column ``by``; one job at a time may change it.

    Folders that no list names any more can be removed once their readers are done.
    """

    def __init__(self, spark: SparkSession, root: str, by: str = "year"):
        self.spark, self.root, self.by = spark, root.rstrip("/"), by

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self):
        conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._path(self.root).getFileSystem(conf)

    def _lists(self) -> list[int]:
        folder = self._path(f"{self.root}/lists")
        files = self._files()
        if not files.exists(folder):
            return []
        names = (entry.getPath().getName() for entry in files.listStatus(folder))
        return sorted(int(name) for name in names if name.isdigit())

    def state(self) -> dict:
        """The current list: ``schema``, ``notes`` and, per partition value, ``folders`` with their bytes."""
        lists = self._lists()
        if not lists:
            return {"schema": None, "notes": {}, "folders": {}}
        stream = self._files().open(self._path(f"{self.root}/lists/{lists[-1]}"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, state: dict) -> None:
        number = max(self._lists(), default=0) + 1
        files, draft = self._files(), self._path(f"{self.root}/lists/draft-{uuid.uuid4().hex}")
        stream = files.create(draft)
        stream.write(json.dumps(state).encode())
        stream.close()
        if not files.rename(draft, self._path(f"{self.root}/lists/{number}")):
            raise RuntimeError(f"another job has changed {self.root} meanwhile")

    def read(self, state: dict | None = None, values: Iterable | None = None) -> DataFrame | None:
        """The table as it is now, or only some partition values; None before the first write."""
        state = state or self.state()
        if state["schema"] is None:
            return None
        schema = StructType.fromJson(state["schema"])
        wanted = None if values is None else {str(value) for value in values}
        folders = [f for value, found in state["folders"].items() if wanted is None or value in wanted for f, _ in found]
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/data")
        return reader.parquet(*(f"{self.root}/data/{folder}" for folder in folders)).select(*schema.names)

    def store(self, rows: DataFrame) -> dict[str, list]:
        """Write rows as files of no list yet; returns their folders with bytes per partition value."""
        edition = f"edition={uuid.uuid4().hex}"
        rows.write.partitionBy(self.by).parquet(f"{self.root}/data/{edition}")
        files, stored = self._files(), {}
        for entry in files.listStatus(self._path(f"{self.root}/data/{edition}")):
            name = entry.getPath().getName()
            if name.startswith(f"{self.by}="):
                size = files.getContentSummary(entry.getPath()).getLength()
                stored[name.removeprefix(f"{self.by}=")] = [[f"{edition}/{name}", size]]
        return stored

    def switch(self, folders: dict[str, list], schema: StructType, notes: dict | None = None) -> None:
        """Let the folders of these partition values take effect, all at once; others stay."""
        state = self.state()
        merged = {value: found for value, found in (state["folders"] | folders).items() if found}
        self._publish({"schema": schema.jsonValue(), "notes": state["notes"] | (notes or {}), "folders": merged})

    def replace(self, rows: DataFrame, values: Iterable = (), notes: dict | None = None) -> None:
        """Replace the partitions in ``rows``, and those of ``values`` even if no row is left for them."""
        columns = [name for name in rows.columns if name != self.by] + [self.by]
        ordered = rows.select(*columns)
        gone = {str(value): [] for value in values}
        self.switch(gone | self.store(ordered.hint("rebalance", self.by)), ordered.schema, notes)

    def partition_values(self, rows: DataFrame) -> list:
        """The partition values that occur in ``rows``."""
        return [row[0] for row in rows.select(F.col(self.by)).distinct().collect()]
