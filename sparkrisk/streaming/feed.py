"""Structured Streaming jobs over the bureau history feed.

All three read the feed with its declared schema from a folder of Parquet
files (new files are new rows) and keep their state in the checkpoint folder,
so a stopped query resumes where it stopped. State grows with distinct keys
(rows, IDs, days), which is why sessions built by :mod:`sparkrisk.session` use
the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.risk import is_late, is_valid_status, monthly_risk, risk_band, utc_date
from ..operators.risk import SCORE_DECIMALS
from ..sources.ingest import credit_checks, with_reason
from ..sources.schemas import SCHEMAS
from .sinks import EpochLog

CREDIT_COLUMNS = ["ID", "MONTHS_BALANCE", "STATUS", "REPORTED_AT"]


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table stored as ``<data_dir>/<name>.parquet`` (file or folder)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if hpath.getFileSystem(conf).getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _run(query, available_now: bool):
    if available_now:
        query.awaitTermination()
    return query


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)


def start_ingest(stream: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str,
                 available_now: bool = True, interval: str = "1 minute"):
    """Validate the feed, drop exact repeats (however late) and append the
    accepted rows to ``table_dir`` and rejected ones, with reasons, to
    ``quarantine_dir``. Returns the two streaming queries."""
    rows = stream.select(*CREDIT_COLUMNS)
    ok = (F.col("ID").isNotNull() & F.col("MONTHS_BALANCE").isNotNull()
          & F.coalesce(F.col("MONTHS_BALANCE") <= 0, F.lit(True)) & is_valid_status("STATUS"))
    valid = rows.where(ok).dropDuplicates(CREDIT_COLUMNS)
    invalid = with_reason(rows.where(~ok).dropDuplicates(CREDIT_COLUMNS), credit_checks())
    q1 = _trigger(valid.writeStream.format("parquet").option("path", table_dir)
                  .option("checkpointLocation", f"{checkpoint}/accepted").outputMode("append"),
                  available_now, interval).start()
    q2 = _trigger(invalid.writeStream.format("parquet").option("path", quarantine_dir)
                  .option("checkpointLocation", f"{checkpoint}/quarantine").outputMode("append"),
                  available_now, interval).start()
    return [_run(q1, available_now), _run(q2, available_now)]


def start_risk_scores(stream: DataFrame, table_root: str, checkpoint: str,
                      available_now: bool = True, interval: str = "1 minute"):
    """Running per-ID sums of monthly risk, upserted into an ID-keyed table."""
    spark = stream.sparkSession
    log = EpochLog(spark, table_root)
    per_id = (stream.where(F.col("ID").isNotNull())
              .groupBy("ID").agg(F.sum(monthly_risk()).alias("risk_sum"),
                                 F.count(F.lit(1)).alias("n_rows"),
                                 F.max("REPORTED_AT").alias("last_reported_at")))
    q = _trigger(per_id.writeStream.outputMode("update")
                 .option("checkpointLocation", checkpoint)
                 .foreachBatch(lambda df, epoch: log.upsert(df, epoch, ["ID"])),
                 available_now, interval).start()
    return _run(q, available_now)


def read_risk_scores(spark: SparkSession, table_root: str) -> DataFrame:
    current = EpochLog(spark, table_root).latest_by(["ID"])
    score = F.round(F.coalesce(F.col("risk_sum"), F.lit(0.0)), SCORE_DECIMALS)
    return current.select("ID", score.alias("risk_score"),
                          risk_band(score).alias("risk_level"),
                          F.col("n_rows").cast("long"), "last_reported_at")


def start_daily_counts(stream: DataFrame, root: str, checkpoint: str,
                       available_now: bool = True, interval: str = "1 minute"):
    """Per UTC arrival day: rows, invalid rows and late rows as per-batch
    increments; distinct IDs from a deduplicated (day, ID) stream whose every
    output row is a first sighting."""
    spark = stream.sparkSession
    counts_log = EpochLog(spark, f"{root}/counts")
    ids_log = EpochLog(spark, f"{root}/ids")
    day = utc_date("REPORTED_AT").alias("report_date")
    bad = ~(is_valid_status("STATUS") & F.coalesce(F.col("MONTHS_BALANCE") <= 0, F.lit(False)))

    def counts(df: DataFrame, epoch: int) -> None:
        inc = df.groupBy(day).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(bad.cast("long")).alias("n_invalid"),
            F.sum(is_late().cast("long")).alias("n_late"))
        counts_log.write(inc, epoch)

    def new_ids(df: DataFrame, epoch: int) -> None:
        ids_log.write(df.groupBy("report_date").agg(F.count(F.lit(1)).alias("n_ids")), epoch)

    q1 = _trigger(stream.writeStream.option("checkpointLocation", f"{checkpoint}/counts")
                  .foreachBatch(counts), available_now, interval).start()
    pairs = stream.select(day, "ID").dropDuplicates(["report_date", "ID"])
    q2 = _trigger(pairs.writeStream.outputMode("append")
                  .option("checkpointLocation", f"{checkpoint}/ids")
                  .foreachBatch(new_ids), available_now, interval).start()
    return [_run(q1, available_now), _run(q2, available_now)]


def read_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = EpochLog(spark, f"{root}/counts").read().groupBy("report_date").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_invalid").cast("long").alias("n_invalid"),
        F.sum("n_late").cast("long").alias("n_late"))
    ids = EpochLog(spark, f"{root}/ids").read().groupBy("report_date").agg(
        F.sum("n_ids").cast("long").alias("n_ids"))
    return (counts.join(ids, "report_date", "left")
            .select("report_date", "n_rows", F.coalesce("n_ids", F.lit(0)).cast("long")
                    .alias("n_ids"), "n_invalid", "n_late"))
