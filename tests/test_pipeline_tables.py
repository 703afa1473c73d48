"""Laws of the imputation, encoding and resampling stages on the real tables."""

import pytest
from pyspark.sql import functions as F

from sparkrisk.operators.pipeline import FeatureEncoder, impute_missing_values
from sparkrisk.operators.risk import label_applicants
from sparkrisk.sources import FEATURES, read_table, read_table_keyed
from tests.compare import data_dir


@pytest.fixture(scope="module")
def stages(spark):
    d = data_dir("sf0.001")
    apps = read_table_keyed(spark, d, "application_record")
    labelled = label_applicants(apps, read_table(spark, d, "credit_record"),
                                keep=["row_key"]).persist()
    imputed = impute_missing_values(labelled).persist()
    encoder = FeatureEncoder.fit(imputed)
    feats = encoder.transform(imputed, keep=["row_key", "ID", "risk_level"]).persist()
    return labelled, imputed, feats


def test_imputation_fills_every_gap_and_keeps_known_values(stages):
    labelled, imputed, _ = stages
    assert imputed.count() == labelled.count()
    assert imputed.where("OCCUPATION_TYPE IS NULL").count() == 0
    assert imputed.where("DAYS_EMPLOYED IS NULL OR DAYS_EMPLOYED > 0").count() == 0
    joined = labelled.alias("a").join(imputed.alias("b"), "row_key")
    changed_known = joined.where(F.col("a.OCCUPATION_TYPE").isNotNull()
                                 & (F.col("a.OCCUPATION_TYPE") != F.col("b.OCCUPATION_TYPE")))
    assert changed_known.count() == 0
    known_occ = labelled.where("OCCUPATION_TYPE IS NOT NULL").select("OCCUPATION_TYPE").distinct()
    assert imputed.select("OCCUPATION_TYPE").distinct().subtract(known_occ).count() == 0
    known_days = labelled.where("DAYS_EMPLOYED <= 0").select("DAYS_EMPLOYED").distinct()
    assert imputed.select("DAYS_EMPLOYED").distinct().subtract(known_days).count() == 0


def test_codes_are_dense_whole_numbers(stages):
    _, _, feats = stages
    for f in FEATURES:
        stats = feats.agg(F.min(f).alias("lo"), F.max(f).alias("hi"),
                          F.countDistinct(f).alias("k"),
                          F.sum((F.col(f) != F.floor(F.col(f))).cast("int")).alias("frac")).first()
        assert stats["lo"] == 0 and stats["frac"] == 0
        assert stats["hi"] == stats["k"] - 1


def test_codes_keep_numeric_order(stages):
    _, imputed, feats = stages
    pairs = imputed.select("row_key", F.col("AMT_INCOME_TOTAL").alias("v")) \
        .join(feats.select("row_key", F.col("AMT_INCOME_TOTAL").alias("code")), "row_key")
    by_code = pairs.groupBy("code").agg(F.min("v").alias("lo"), F.max("v").alias("hi")) \
        .orderBy("code").collect()
    assert all(r["lo"] == r["hi"] for r in by_code)
    assert all(a["hi"] < b["lo"] for a, b in zip(by_code, by_code[1:]))
