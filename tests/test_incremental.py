"""Upserts and label refreshes are order-, split- and replay-independent;
streams give the batch result and survive a restart."""

import datetime
import os
import random

from pyspark.sql import functions as F

from sparkrisk.operators.risk import risk_score
from sparkrisk.plans.incremental import (build_labels, read_credit_months, refresh_labels,
                                         upsert_credit_months)
from sparkrisk.sources import CREDIT_SCHEMA
from sparkrisk.streaming.feed import (read_daily_counts, read_risk_scores, start_daily_counts,
                                      start_ingest, start_risk_scores)


def _feed(spark, n=400, seed=2):
    rnd = random.Random(seed)
    base = datetime.datetime(2026, 6, 1)
    rows = []
    for i in range(n):
        rows.append((rnd.randint(1, 30), -rnd.randint(0, 6),
                     rnd.choice(["0", "1", "C", "X", "5", "4", " 1", None]),
                     base + datetime.timedelta(days=rnd.randint(0, 400))))
    rows += rows[:20]                                  # exact re-sent repeats
    rows.append((5900000001, 0, "1", base))            # a pooled account row
    rows.append((7, 1, "1", base))                     # a month that is not reported yet
    return spark.createDataFrame(rows, CREDIT_SCHEMA)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_any_order_split_and_replay(spark, tmp_path):
    feed = _feed(spark).persist()
    one = str(tmp_path / "one")
    upsert_credit_months(spark, one, feed, "all")
    parts = feed.withColumn("p", F.pmod(F.xxhash64("ID", "REPORTED_AT"), F.lit(3)))
    many = str(tmp_path / "many")
    for p in (2, 0, 1):
        upsert_credit_months(spark, many, parts.where(f"p = {p}").drop("p"), f"b{p}")
    upsert_credit_months(spark, many, parts.where("p = 0").drop("p"), "b0")   # a replay
    assert _sorted(read_credit_months(spark, one)) == _sorted(read_credit_months(spark, many))
    keys = read_credit_months(spark, many).groupBy("ID", "MONTHS_BALANCE").count()
    assert keys.where("count > 1").count() == 0


def test_refresh_equals_full_recomputation(spark, tmp_path):
    feed = _feed(spark).persist()
    cutoff = datetime.datetime(2026, 12, 1, tzinfo=datetime.timezone.utc)
    root = str(tmp_path / "labels")
    build_labels(spark, root, feed, cutoff)
    out = refresh_labels(spark, root, feed)
    again = refresh_labels(spark, root, feed)          # offered twice: no change
    full = risk_score(feed)
    assert _sorted(out.select("ID", "risk_score", "risk_level")) == _sorted(full)
    assert _sorted(out) == _sorted(again)
    # A late row of a known ID, a new row, and an ID that was not there before.
    known = feed.where("REPORTED_AT <= '2026-11-01'").select("ID").first()["ID"]
    late, new = (datetime.datetime(2026, m, 2, tzinfo=datetime.timezone.utc) for m in (6, 12))
    more = feed.unionByName(spark.createDataFrame([(known, -3, "5", late), (known, 0, "5", new), (77, 0, "5", late)], feed.schema))
    later = refresh_labels(spark, root, more)
    assert _sorted(later.select("ID", "risk_score", "risk_level")) == _sorted(risk_score(more))
    assert {r["ID"]: r["changed"] for r in later.where(F.col("ID").isin(known, 77)).collect()} == {known: True, 77: False}


def _write_files(feed, folder, n):
    """Split the feed into ``n`` Parquet files written in a shuffled order."""
    with_part = feed.withColumn("p", F.pmod(F.xxhash64("ID", "STATUS", "REPORTED_AT"), F.lit(n)))
    for p in random.Random(1).sample(range(n), n):
        with_part.where(f"p = {p}").drop("p").coalesce(1).write.parquet(f"{folder}/f{p}")


def _stream(spark, folder, files=1):
    return spark.readStream.schema(CREDIT_SCHEMA).option("maxFilesPerTrigger", files) \
        .option("recursiveFileLookup", "true").parquet(folder)


def test_streams_equal_batch_and_restart(spark, tmp_path):
    feed = _feed(spark).persist()
    src = str(tmp_path / "src")
    os.makedirs(src)
    _write_files(feed, src, 4)
    out = str(tmp_path / "out")
    # Run once over the files, then again from the same checkpoint: nothing repeats.
    for _ in range(2):
        start_ingest(_stream(spark, src), f"{out}/table", f"{out}/quarantine", f"{out}/ck")
        start_risk_scores(_stream(spark, src), f"{out}/scores", f"{out}/ck_scores")
        start_daily_counts(_stream(spark, src), f"{out}/daily", f"{out}/ck_daily")
    table = spark.read.schema(CREDIT_SCHEMA).parquet(f"{out}/table")
    valid = feed.where("MONTHS_BALANCE <= 0 AND STATUS IN ('0','1','2','3','4','5','C','X')")
    assert _sorted(table) == _sorted(valid.distinct())
    scores = read_risk_scores(spark, f"{out}/scores")
    assert _sorted(scores.select("ID", "risk_score", "risk_level")) == _sorted(risk_score(feed))
    assert scores.agg(F.sum("n_rows")).first()[0] == feed.count()
    daily = read_daily_counts(spark, f"{out}/daily")
    assert daily.agg(F.sum("n_rows")).first()[0] == feed.count()
