"""Readers, validated ingestion and the approximate summaries' guarantees."""

import pytest
from pyspark.sql import functions as F

from sparkrisk import jobs
from sparkrisk.operators import outliers
from sparkrisk.operators.features import engineer_features
from sparkrisk.operators.risk import risk_score, risk_score_quantiles
from sparkrisk.sources import read_csv_table, read_table, split_credit_records
from tests.compare import data_dir


def test_csv_export_reads_like_parquet(spark, tmp_path):
    d = data_dir("sf0.001")
    apps = read_table(spark, d, "application_record")
    path = str(tmp_path / "apps.csv")
    apps.write.option("header", True).option("nullValue", "NA") \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    back = read_csv_table(spark, path, "application_record")
    assert back.schema == apps.schema
    assert back.exceptAll(apps).count() == 0 and apps.exceptAll(back).count() == 0


def test_csv_status_codes_stay_text(spark, tmp_path):
    path = tmp_path / "credit.csv"
    # made-up rows for the test: digit-only statuses and a missing-value token
    path.write_text("ID,MONTHS_BALANCE,STATUS,REPORTED_AT\n1,0,0,2027-01-02 00:00:00\n"
                    "1,-1,NULL,2026-12-02 00:00:00\n")
    rows = read_csv_table(spark, str(path), "credit_record").orderBy("MONTHS_BALANCE").collect()
    assert [r["STATUS"] for r in rows] == [None, "0"]


def test_history_ingest_partitions_distinct_rows(spark):
    credit = read_table(spark, data_dir("odd"), "credit_record")
    valid, invalid = split_credit_records(credit)
    assert valid.count() + invalid.count() == credit.distinct().count()
    assert invalid.where("reason = ''").count() == 0


def _rank_ok(values, q, p, tol):
    """The value's rank range lies within ``tol`` (at least one rank) of p(n-1)."""
    tol = max(tol, 1.0)
    n = len(values)
    lo = sum(1 for v in values if v < q)
    hi = sum(1 for v in values if v <= q) - 1
    target = p * (n - 1)
    return lo - tol <= target <= hi + tol


def test_approximate_quartiles_are_close_in_rank(spark):
    df = engineer_features(read_table(spark, data_dir("sf0.01"), "application_record"))
    stats = outliers.box_stats(df, approx_accuracy=10_000).collect()
    for r in stats:
        values = sorted(x[0] for x in df.select(r["feature"]).dropna().collect())
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert q in values and _rank_ok(values, q, p, 0.001 * len(values))


def test_approximate_deciles_are_close_in_rank(spark):
    scores = risk_score(read_table(spark, data_dir("sf0.01"), "credit_record")).persist()
    out = risk_score_quantiles(scores).collect()
    for lvl in {r["risk_level"] for r in out}:
        values = sorted(x[0] for x in scores.where(F.col("risk_level") == lvl)
                        .select("risk_score").collect())
        rows = sorted((r for r in out if r["risk_level"] == lvl), key=lambda r: r["p"])
        assert all(a["value"] <= b["value"] for a, b in zip(rows, rows[1:]))
        for r in rows:
            assert r["n_ids"] == len(values)
            assert _rank_ok(values, r["value"], r["p"], 0.001 * len(values))


def test_active_accounts_within_two_percent(spark):
    d = data_dir("sf0.01")
    approx = {r[0]: r for r in jobs.approx_active_accounts_by_month(spark, d).collect()}
    credit = read_table(spark, d, "credit_record")
    exact = (credit.where("MONTHS_BALANCE <= 0 AND STATUS IS NOT NULL AND STATUS <> 'X'")
             .groupBy("MONTHS_BALANCE").agg(F.countDistinct("ID").alias("n"),
                                            F.count(F.lit(1)).alias("rows")).collect())
    for r in exact:
        a = approx[r["MONTHS_BALANCE"]]
        assert a["n_rows"] == r["rows"]
        if r["n"] < 1000:
            assert a["approx_ids"] == r["n"]
        else:
            assert abs(a["approx_ids"] - r["n"]) <= 0.02 * r["n"]
