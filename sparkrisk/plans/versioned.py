"""Append-only versioned tables with an atomic commit record.

Each change writes new Parquet folders and then one small commit file naming
the folders that make up the table. Readers use the newest commit only, so a
run that stops midway leaves the last committed table intact, and nothing
earlier is ever rewritten or removed. Commit files also record the batches or
cutoffs already applied, which makes reruns idempotent.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


class VersionedTable:
    """A table made of Parquet part folders listed in numbered commit files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- commit log ---------------------------------------------------------------
    def _commit_dir(self) -> str:
        return f"{self.root}/_commits"

    def latest(self) -> dict | None:
        fs, path, jvm = _jvm_fs(self.spark, self._commit_dir())
        if not fs.exists(path):
            return None
        versions = []
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                versions.append(int(name[:-5]))
        if not versions:
            return None
        v = max(versions)
        text = self.spark.sparkContext.wholeTextFiles(f"{self._commit_dir()}/{v:08d}.json").first()[1]
        return json.loads(text)

    def commit(self, parts: dict[str, str], info: dict) -> dict:
        """Publish a new version listing ``parts`` (name -> folder)."""
        prev = self.latest()
        version = 0 if prev is None else prev["version"] + 1
        record = {"version": version, "parts": parts, **info}
        fs, _, jvm = _jvm_fs(self.spark, self._commit_dir())
        tmp = jvm.org.apache.hadoop.fs.Path(f"{self._commit_dir()}/.{uuid.uuid4().hex}.tmp")
        final = jvm.org.apache.hadoop.fs.Path(f"{self._commit_dir()}/{version:08d}.json")
        out = fs.create(tmp, False)
        out.write(bytearray(json.dumps(record).encode("utf-8")))
        out.close()
        if not fs.rename(tmp, final):
            raise RuntimeError(f"concurrent commit of version {version} in {self.root}")
        return record

    def new_part_dir(self) -> str:
        return f"{self.root}/part-{uuid.uuid4().hex[:16]}"

    # -- reading --------------------------------------------------------------------
    def read(self, schema=None, names: list[str] | None = None) -> DataFrame | None:
        rec = self.latest()
        if rec is None:
            return None
        dirs = [d for k, d in rec["parts"].items() if names is None or k in names]
        if not dirs:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*dirs)
