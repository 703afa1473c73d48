"""Reports over accounts and months spread over more tasks as the history grows."""

import pytest
from pyspark.sql import functions as F

from sparkrisk.operators import quality, ranking


@pytest.mark.parametrize("report", [quality.account_summary])
def test_tasks_grow_with_the_rows(spark, monkeypatch, report):
    credit = spark.range(600).select((F.col("id") % 50).alias("ID"), (-(F.col("id") % 12)).cast("int").alias("MONTHS_BALANCE"),
                                     F.lit("1").alias("STATUS"), F.lit("2026-12-01").cast("timestamp").alias("REPORTED_AT"))
    plain = sorted(report(credit).collect())
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 10)
    many = report(credit)
    assert "RepartitionByExpression" in (plan := many._jdf.queryExecution().optimizedPlan().toString()) and ", 60" in plan
    assert sorted(many.collect()) == plain


def test_quality_counts_of_copies_and_conflicts(spark):
    rows = [(1, 0, "0"), (1, 0, "0"), (1, 0, None), (2, -1, "C"), (2, -1, "C"), (2, -1, "C"), (3, -1, None), (3, -1, None)]
    credit = spark.createDataFrame(rows, "ID long, MONTHS_BALANCE int, STATUS string") \
        .withColumn("REPORTED_AT", F.lit("2026-12-05").cast("timestamp"))
    found = {r["check"]: r["n_rows"] for r in quality.credit_quality_report(credit, spark.createDataFrame([(1,)], "ID long")).collect()}
    assert (found["exact_repeat"], found["conflicting_month"], found["orphan"], found["total"]) == (4, 3, 5, 8)
