"""Results that a stream replaces at every refresh, readable at any time."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from paysentry.sources.files import list_folders, path_exists, remove_folder


class LatestResult:
    """A folder with one subfolder per refresh; readers take the newest complete one.

    Nothing is overwritten, so a reader never meets a half-written result and a restarted stream
    goes on from what it finds.  Results written by this object are removed ``keep`` refreshes later.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int = 5):
        self.spark = spark
        self.folder = folder
        self.keep = keep
        self._written: list[str] = []

    def write(self, rows: DataFrame, epoch: int) -> None:
        path = f"{self.folder}/{epoch:012d}-{time.time_ns():020d}"
        rows.write.parquet(path)
        self._written.append(path)
        while len(self._written) > self.keep:
            remove_folder(self.spark, self._written.pop(0))

    def path(self, before_epoch: int | None = None) -> str | None:
        """The newest complete result (of an epoch before the given one), or None."""
        for path in reversed(list_folders(self.spark, self.folder)):
            epoch = int(path.rsplit("/", 1)[-1].split("-")[0])
            if (before_epoch is None or epoch < before_epoch) and path_exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return None

    def read(self, schema, before_epoch: int | None = None) -> DataFrame:
        """The rows of that result; none when there is no result yet."""
        path = self.path(before_epoch)
        return self.spark.read.schema(schema).parquet(path) if path else self.spark.createDataFrame([], schema)
