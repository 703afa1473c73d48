"""Session helpers: a sensible local session for tests and tools, and the
shared folder used for written tables and checkpoints."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "sparkrisk.warehouse"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "sparkrisk", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and the web UI off.

    ``driver_memory`` only matters in local mode, where the driver JVM also
    runs the tasks.
    """
    builder = (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def share_package(spark: SparkSession | None = None) -> None:
    """Let Python workers import this package from where the driver did.

    In local mode, and on clusters whose nodes see the same path, this replaces
    installing the package or sending it with ``--py-files``; elsewhere it does
    nothing.
    """
    spark = spark or SparkSession.active()
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    path = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in path.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, path]))


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Queries that start inside send at most ``rows`` rows at once to Python, for tables of
    long texts: a batch is held by Spark and by the Python process at the same time."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= rows:
        spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Joins that are planned inside send a table to all executors, by way of the driver,
    only after its rows were measured to be few. The size of its files says little: codes
    and keys that take a few bytes a row there take hundreds in memory."""
    guess, measured = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    before = {name: spark.conf.get(name, None) for name in (guess, measured)}
    if before[measured] is None:
        spark.conf.set(measured, spark.conf.get(guess))
    spark.conf.set(guess, "-1")
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    ``spark.checkpoint.dir`` is read from the session. Only when it is unset (a
    session in local mode) a folder below the system temp dir is chosen and
    registered, so that ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile
        configured = os.path.join(tempfile.gettempdir(), "sparkrisk-checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write.

    ``sparkrisk.warehouse`` wins when set; otherwise a ``sparkrisk-tables``
    folder inside the shared checkpoint folder.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return root.rstrip("/") + "/sparkrisk-tables"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused output folder for one run of ``job``.

    Jobs write into new folders instead of overwriting, so nothing written by an
    earlier run is ever removed.
    """
    return f"{warehouse_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
