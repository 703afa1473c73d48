"""Exactly-once micro-batch sinks for ``foreachBatch``.

:class:`EpochLog` writes each micro-batch into its own new folder and then
publishes it with a small commit file named after the batch (epoch) id. A batch
that Spark replays after a failure finds its commit file and is skipped, so no
row is written twice; a batch that failed before its commit is simply written
again into a fresh folder. Nothing is ever overwritten or removed.

Readers combine the committed batches: :meth:`EpochLog.latest_by` keeps the
row of the newest batch per key (an upsert table), :meth:`EpochLog.read`
returns all committed rows (an append table). :meth:`EpochLog.upsert` merges
the batches of an upsert table from time to time, so that a read opens a
bounded number of folders however long the stream has run. Merged folders stay
in place for readers that have begun; what no reader needs may be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Batches of an upsert table that are read one by one before they are merged.
MERGE_AFTER = 20


class EpochLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _epochs(self, kind: str) -> list[int]:
        fs, base = self._path(kind)
        if not fs.exists(base):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(base)]
        return sorted(int(n) for n in names if n.isdigit())

    def _folder(self, kind: str, epoch: int) -> str:
        fs, marker = self._path(f"{kind}/{epoch:012d}")
        jvm = self.spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(marker), "UTF-8"))
        try:
            return reader.readLine()
        finally:
            reader.close()

    def committed(self) -> dict[int, str]:
        """Folders that make up the table, by epoch: the newest merge and the batches after it."""
        merged = self._epochs("_merged")[-1:]
        after = [e for e in self._epochs("_commits") if not merged or e > merged[0]]
        return {e: self._folder("_merged", e) for e in merged} | {e: self._folder("_commits", e) for e in after}

    def _publish(self, kind: str, epoch: int, rows: DataFrame) -> None:
        fs, marker = self._path(f"{kind}/{epoch:012d}")
        if fs.exists(marker):
            return
        folder = f"{self.root}/e{epoch:012d}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(folder)
        _, tmp = self._path(f"{kind}/.{uuid.uuid4().hex}")
        out = fs.create(tmp, False)
        out.write(bytearray(folder.encode("utf-8")))
        out.close()
        if not fs.rename(tmp, marker):
            fs.delete(tmp, False)  # another attempt committed first

    def write(self, batch: DataFrame, epoch: int) -> None:
        """Append a batch, once."""
        self._publish("_commits", epoch, batch)

    def upsert(self, batch: DataFrame, epoch: int, keys: list[str], merge_after: int = MERGE_AFTER) -> None:
        """Replace the rows of the batch's keys, once; merges the table after ``merge_after`` batches."""
        self.write(batch, epoch)
        folders = self.committed()
        if len(folders) > merge_after:
            self._publish("_merged", max(folders), self.latest_by(keys))

    def read(self) -> DataFrame | None:
        """All committed rows, with the number of their batch in ``_epoch``."""
        folders = self.committed()
        if not folders:
            return None
        epoch = F.regexp_extract("_metadata.file_path", r"/e(\d{12})-[0-9a-f]{12}/[^/]*$", 1).cast("long")
        return self.spark.read.parquet(*folders.values()).withColumn("_epoch", epoch)

    def latest_by(self, keys: list[str]) -> DataFrame | None:
        """Rows of the newest committed batch for each key."""
        rows = self.read()
        if rows is None:
            return None
        newest = Window.partitionBy(*keys).orderBy(F.desc("_epoch"))
        return (rows.withColumn("_r", F.row_number().over(newest)).where("_r = 1")
                .drop("_r", "_epoch"))
