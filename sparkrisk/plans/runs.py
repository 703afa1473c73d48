"""Runs of several stages that can be stopped and started again.

What a stage makes is written beside the run and moved to its place when it is complete.
A run that starts again in the same folder finds the finished stages there and goes on with
the first one that is missing. Half-written attempts stay where they are and are never read.
One process at a time may work on a run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import measured_broadcasts


class Run:
    """The finished stages in the folder ``path``, which every executor must reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _place(self, path: str):
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return place, place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def finished(self, name: str) -> bool:
        place, files = self._place(f"{self.path}/{name}")
        return files.exists(place)

    def make(self, name: str, save: Callable[[str], None]) -> str:
        """The folder of stage ``name``, filled by ``save`` unless that was finished before."""
        target, files = self._place(f"{self.path}/{name}")
        if not files.exists(target):
            attempt = f"{self.path}/_attempts/{uuid.uuid4().hex}"
            with measured_broadcasts(self.spark):
                save(attempt)
            files.mkdirs(target.getParent())
            if not files.rename(self._place(attempt)[0], target):
                raise RuntimeError(f"could not move {attempt} to {target}")
        return f"{self.path}/{name}"

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table of stage ``name``, built and written unless that was finished before."""
        return self.spark.read.parquet(self.make(name, lambda path: build().write.parquet(path)))
