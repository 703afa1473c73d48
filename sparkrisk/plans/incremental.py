"""Incremental maintenance of the account-month table and the risk labels.

* :func:`upsert_credit_months` merges batches of the history feed into a table
  keyed by (ID, MONTHS_BALANCE) that keeps each account-month's latest report.
  The table is split into one part per month, and a merge rewrites only the
  months a batch touches. Keeping "the greatest (REPORTED_AT, STATUS)" is
  commutative and idempotent, so batch order, batch splits and replays after a
  restart all give the same table.
* :func:`refresh_labels` keeps per-ID risk labels and recomputes only the IDs whose
  history differs from what their label rests on, so that the result equals a full
  recomputation.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.risk import is_valid_status
from ..operators.risk import risk_score
from .versioned import VersionedTable

CREDIT_COLUMNS = ["ID", "MONTHS_BALANCE", "STATUS", "REPORTED_AT"]
DEFAULT_CUTOFF = datetime.datetime(2027, 1, 1, tzinfo=datetime.timezone.utc)


def latest_per_month(credit: DataFrame) -> DataFrame:
    """Valid reported rows reduced to one per account-month: the greatest
    REPORTED_AT, ties to the greatest STATUS. A partial aggregation."""
    valid = credit.where((F.col("MONTHS_BALANCE") <= 0) & is_valid_status("STATUS")
                         & F.col("ID").isNotNull())
    # (report time, status) packed into one long: micros * 256 + status char
    # code. Valid codes are single characters, so the packed order is the
    # (time, status) order and the choice is a plain hash-aggregated max.
    missing = -(1 << 54)
    micros = F.coalesce(F.unix_micros("REPORTED_AT"), F.lit(missing))
    packed = F.shiftleft(micros, 8) + F.ascii("STATUS").cast("long")
    best = valid.groupBy("ID", "MONTHS_BALANCE").agg(F.max(packed).alias("k"))
    ts = F.shiftright(F.col("k"), 8)
    return best.select(
        "ID", "MONTHS_BALANCE",
        F.expr("chr(CAST(k & 255 AS INT))").alias("STATUS"),
        F.when(ts != missing, F.timestamp_micros(ts)).alias("REPORTED_AT"))


def upsert_credit_months(spark: SparkSession, table_root: str, batch: DataFrame,
                         batch_id: str) -> DataFrame:
    """Merge one batch into the account-month table at ``table_root``.

    A batch already recorded in the commit log is skipped, so re-running it
    after a restart changes nothing.
    """
    table = VersionedTable(spark, table_root)
    rec = table.latest()
    applied = set(rec.get("batches", [])) if rec else set()
    if batch_id in applied:
        return read_credit_months(spark, table_root)
    incoming = latest_per_month(batch.select(*CREDIT_COLUMNS))
    # The touched months: at most one entry per month offset in the feed.
    months = sorted(r[0] for r in incoming.select("MONTHS_BALANCE").distinct().collect())
    parts = dict(rec["parts"]) if rec else {}
    touched = [str(m) for m in months]
    old = _read_parts(spark, {m: parts[m] for m in touched if m in parts})
    merged = incoming if old is None else latest_per_month(old.unionByName(incoming))
    new_dir = table.new_part_dir()
    merged.write.partitionBy("MONTHS_BALANCE").parquet(new_dir)
    for m in touched:
        parts[m] = f"{new_dir}/MONTHS_BALANCE={m}"
    table.commit(parts, {"batches": sorted(applied | {batch_id})})
    return read_credit_months(spark, table_root)


def _read_parts(spark: SparkSession, parts: dict[str, str]) -> DataFrame | None:
    """Union of month parts; parts written together are read in one scan, with
    the month recovered from the ``MONTHS_BALANCE=<m>`` folder names."""
    by_write: dict[str, list[str]] = {}
    for folder in parts.values():
        by_write.setdefault(folder.rsplit("/", 1)[0], []).append(folder)
    frames = [spark.read.option("basePath", base).parquet(*folders)
              for base, folders in sorted(by_write.items())]
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(F.col("ID").cast("long"), F.col("MONTHS_BALANCE").cast("int"),
                      F.col("STATUS").cast("string"), F.col("REPORTED_AT").cast("timestamp"))


def read_credit_months(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The committed account-month table."""
    rec = VersionedTable(spark, table_root).latest()
    return None if rec is None else _read_parts(spark, rec["parts"])


# --- risk labels -----------------------------------------------------------------

def _processed(credit: DataFrame) -> DataFrame:
    """Number and digest of the history rows of every ID, whatever their order."""
    return credit.groupBy("ID").agg(F.count("*").alias("seen_rows"),
                                    F.bit_xor(F.xxhash64(*CREDIT_COLUMNS)).alias("seen_digest"),
                                    F.max("REPORTED_AT").alias("last_report"))


def _labels(credit: DataFrame) -> DataFrame:
    return risk_score(credit).join(_processed(credit).drop("last_report"), "ID")


def build_labels(spark: SparkSession, state_root: str, credit: DataFrame,
                 cutoff: datetime.datetime) -> dict:
    """Initial label state: risk over rows reported up to ``cutoff``."""
    table = VersionedTable(spark, state_root)
    rec = table.latest()
    if rec is not None:
        return rec
    part = table.new_part_dir()
    _labels(credit.where(F.col("REPORTED_AT") <= F.lit(cutoff))).write.parquet(part)
    return table.commit({"labels": part}, {"cutoff": cutoff.isoformat()})


def refresh_labels(spark: SparkSession, state_root: str, credit: DataFrame) -> DataFrame:
    """Bring the labels up to all rows of ``credit``: ID, risk_score, risk_level and
    changed, true for IDs with a row reported after the cutoff of the first state.

    The state keeps the number and a digest of the rows that each label rests on. IDs
    where these differ, because of new, late or first rows, are recomputed from their
    whole history; if there are none, nothing is written.
    """
    table = VersionedTable(spark, state_root)
    rec = table.latest()
    if rec is None:
        raise ValueError("no label state; call build_labels first")
    cutoff = datetime.datetime.fromisoformat(rec["cutoff"])
    known = spark.read.parquet(rec["parts"]["labels"])
    rows = _processed(credit.where(F.col("ID").isNotNull()))
    old = known.select("ID", F.col("seen_rows").alias("rows"), F.col("seen_digest").alias("digest"))
    touched = rows.join(old, "ID", "left").where(
        ~F.col("seen_rows").eqNullSafe(F.col("rows")) | ~F.col("seen_digest").eqNullSafe(F.col("digest"))).select("ID")
    part = table.new_part_dir()
    touched.write.parquet(f"{part}/touched")
    touched = spark.read.parquet(f"{part}/touched")
    if not touched.isEmpty():
        known.join(touched, "ID", "left_anti").unionByName(_labels(credit.join(touched, "ID", "left_semi"))) \
            .write.parquet(f"{part}/labels")
        table.commit({"labels": f"{part}/labels"}, {"cutoff": rec["cutoff"]})
        known = spark.read.parquet(f"{part}/labels")
    return known.join(rows.select("ID", (F.col("last_report") > F.lit(cutoff)).alias("changed")), "ID") \
        .select("ID", "risk_score", "risk_level", "changed")
