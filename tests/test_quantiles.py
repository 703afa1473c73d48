"""Quantiles and score ranges that no single task has to hold."""

import random

from pyspark.sql import functions as F

from sparkrisk.operators import metrics
from sparkrisk.operators.quantiles import exact_quantiles

SHARES = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


def test_narrowed_quantiles_equal_percentile(spark):
    rng = random.Random(4)
    columns = {
        "distinct": [rng.gauss(0, 1e6) for _ in range(3000)],
        "skewed": [rng.random() ** 40 for _ in range(2001)],
        "two_values": [1.0, 7.0] * 1000,
        "one_value": [3.0] * 900,
        "few_rows": [5.0, 1.0, 2.0],
        "not_numbers": [float("nan")] * 800 + [-float("inf")] * 100 + [float(i) for i in range(600)],
        "nulls": [None] * 10,
    }
    values = spark.createDataFrame([(f, v) for f, vs in columns.items() for v in vs], "feature string, value double")
    plain = {r["feature"]: (r["n"], str(r["q"])) for r in values.where("value is not null").groupBy("feature").agg(
        F.count("*").alias("n"), F.percentile("value", F.array(*map(F.lit, SHARES))).alias("q")).collect()}
    found = {r["feature"]: (r["n_values"], str(r["q"])) for r in exact_quantiles(values, SHARES, rows=20).collect()}
    assert found == plain and len(found) == 6
    assert exact_quantiles(values.limit(0), SHARES).count() == 0


def test_scores_close_together_share_no_task(spark):
    """Of a confident model's scores, 90% lie above 0.999."""
    rows = spark.range(20_000).select(
        F.lit("m").alias("model"), F.when(F.rand(1) < 0.6, "a").otherwise("b").alias("truth"),
        F.when(F.col("id") % 10 > 0, 1 - F.rand(2) / 1000).otherwise(F.rand(3)).alias("score"))
    ranges = metrics.in_ranges(rows, 16, ["model", "score"], "range").groupBy("range").count()
    assert ranges.agg(F.max("count")).first()[0] < 2 * 20_000 / 16
    few, many = (metrics.class_auc(rows.checkpoint(), {"a": "score"}, n).first()["auc"] for n in (1, 16))
    assert abs(few - many) < 1e-12
