"""An append-only table of named batches."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


class BatchLog:
    """Rows under ``path``, one folder per batch, which is never written again.

    A batch is written aside and moved to its place whole, so readers see all of it
    or nothing, and a batch that comes again under its name adds nothing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def append(self, batch: str, rows: DataFrame) -> bool:
        """Add a batch; False if the log has one of that name."""
        if not re.fullmatch(r"[A-Za-z0-9.-]+", batch):
            raise ValueError(f"no name for a batch: {batch}")
        target = self._path(f"batch={batch}")
        files = target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(target):
            return False
        # Readers skip folders with an underscore; what a stopped run left there is replaced.
        aside = f"_writing-{batch}"
        rows.write.mode("overwrite").parquet(f"{self.path}/{aside}")
        if not files.rename(self._path(aside), target):
            raise OSError(f"could not move batch {batch} to its place")
        return True

    def names(self) -> list[str]:
        """The batches the log has."""
        found = self._path("batch=*")
        files = found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(status.getPath().getName().removeprefix("batch=") for status in files.globStatus(found) or [])

    def read(self) -> DataFrame:
        """All rows, with the name of their ``batch``."""
        return self.spark.read.schema(f"{self.schema}, batch string").parquet(self.path)
