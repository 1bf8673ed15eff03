"""Intermediate tables of one job, kept in the shared folder all executors can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.session import fresh_dir


class WorkFolder:
    """A new folder under ``spark.checkpoint.dir`` for the tables one job writes on the way.

    Stored tables cut the lineage: a lost executor costs a re-read, not a recomputation. What a
    returned DataFrame still reads has to stay until that DataFrame is no longer used; tables
    that only an earlier step needed can go with :meth:`drop`.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = fresh_dir(spark, name)
        self._made: dict[int, str] = {}
        self._count = 0

    def new_path(self) -> str:
        """A path in this folder that nothing uses yet."""
        self._count += 1
        return f"{self.path}/{self._count:03d}"

    def new_folder(self) -> str:
        """A new folder for files that tasks write themselves."""
        path = self.new_path()
        self._file_system(path).mkdirs(self._hadoop_path(path))
        return path

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the stored table."""
        path = self.new_path()
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Remove a table that :meth:`keep` wrote; anything else is left alone."""
        path = self._made.pop(id(stored), None)
        if path is not None:
            self.remove(path)

    def remove(self, path: str) -> None:
        """Remove a path that :meth:`new_path` gave out."""
        if not path.startswith(f"{self.path}/"):
            raise ValueError(f"{path} is not in this work folder")
        self._file_system(path).delete(self._hadoop_path(path), True)

    def _hadoop_path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _file_system(self, path: str):
        conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._hadoop_path(path).getFileSystem(conf)
