"""Small worked examples of the labelling, feature and metric rules."""

import datetime

import pytest
from pyspark.sql import functions as F

from sparkrisk.functions import experience_band, cap_count
from sparkrisk.operators import metrics, outliers, risk
from sparkrisk.operators.encoding import OrdinalEncoderModel, label_encode

TS = datetime.datetime(2027, 1, 2)


def history(spark, rows):
    return spark.createDataFrame([(i, m, s, TS) for i, m, s in rows],
                                 "ID long, MONTHS_BALANCE int, STATUS string, REPORTED_AT timestamp")


@pytest.mark.parametrize("rows,score,level", [
    ([(0, "C"), (-1, "0")], 0.0, "No Risk"),
    ([(0, "1"), (-1, "X")], 1.5, "No Risk"),
    ([(0, "3"), (-1, "1")], 3.5, "Medium Risk"),
    ([(0, "5")], 5.0, "High Risk"),
    ([(0, "4")], 0.0, "No Risk"),
    ([(0, "2"), (-1, "4"), (-3, "2")], 2.5, "Medium Risk"),
    ([(0, "1"), (-3, "1"), (-5, "1"), (-11, "1")], 1.5, "No Risk"),
])
def test_risk_score_examples(spark, rows, score, level):
    r = risk.risk_score(history(spark, [(1, m, s) for m, s in rows])).first()
    assert r["risk_score"] == pytest.approx(score) and r["risk_level"] == level


def test_month_one_and_invalid_codes_have_no_weight(spark):
    rows = risk.monthly_risk(history(spark, [(1, 1, "1"), (1, 2, "1"), (1, 0, " 1"), (1, 0, "c"),
                                             (1, 0, None)])).collect()
    by = {(r["MONTHS_BALANCE"], r["STATUS"]): r for r in rows}
    assert by[(1, "1")]["recency_weight"] is None and by[(1, "1")]["monthly_risk"] is None
    assert by[(2, "1")]["recency_weight"] == -1.0
    assert all(by[(0, s)]["status_weight"] is None for s in (" 1", "c", None))


def test_experience_bands_and_caps(spark):
    days = [0, -364, 365243, None, -365, -2189, -2190, -4014, -4015, -7664, -7665]
    df = spark.createDataFrame([(d,) for d in days], "d int")
    got = [r[0] for r in df.select(experience_band(F.when(F.col("d") <= 0, F.col("d")))).collect()]
    assert got == [None, None, None, None, "Low Experience", "Low Experience",
                   "Medium Experience", "Medium Experience", "High Experience",
                   "High Experience", "Very High Experience"]
    caps = spark.createDataFrame([(5,), (6,), (None,)], "c int").select(cap_count("c", 5)).collect()
    assert [r[0] for r in caps] == [5, 5, None]


def test_label_and_ordinal_codes(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("Z",)], "v string")
    codes = {r["value"]: (r["code"], r["n_rows"]) for r in label_encode(df, ["v"]).collect()}
    assert codes == {"Z": (0, 1), "a": (1, 1), "b": (2, 2)}
    fit = spark.createDataFrame([(2.0,), (10.0,), (5.0,)], "x double")
    enc = OrdinalEncoderModel.fit(fit, ["x"])
    apply = spark.createDataFrame([(2.0,), (5.0,), (10.0,), (7.0,), (None,)], "x double")
    assert [r[0] for r in enc.transform(apply).collect()] == [0.0, 1.0, 2.0, -1.0, -1.0]


def test_join_keeps_repeated_applications(spark):
    apps = spark.createDataFrame([(1,), (1,), (2,)], "ID long")
    from sparkrisk.sources import APPLICATION_NAMES
    for c in APPLICATION_NAMES[1:]:
        apps = apps.withColumn(c, F.lit(None).cast("string"))
    out = risk.label_applicants(apps, history(spark, [(1, 0, "C"), (3, 0, "5")]))
    assert sorted(r["ID"] for r in out.collect()) == [1, 1]


def test_box_stats_example(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 4, 8, 16, 100]], "x double")
    r = outliers.box_stats(df, ["x"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (2.5, 6.0, 14.0)
    assert (r["lower_fence"], r["upper_fence"]) == (-14.75, 31.25)
    assert (r["lower_whisker"], r["upper_whisker"], r["n_outliers"]) == (1.0, 16.0, 1)
    capped = outliers.iqr_cap(df.withColumn("ID", F.lit(1)), ["x"]).collect()
    assert max(r["x"] for r in capped) == 31.25


def test_class_weights_example(spark):
    df = spark.createDataFrame([("a",)] * 6 + [("b",)] * 3 + [("c",)], "risk_level string")
    w = {r["risk_level"]: r["weight"] for r in risk.class_weights(df).collect()}
    assert w == pytest.approx({"a": 5 / 9, "b": 10 / 9, "c": 10 / 3})


def _example_eval(spark):
    levels = ["High Risk", "Medium Risk", "No Risk"]
    truth = [0, 0, 1, 1, 2, 2]
    pred = [0, 1, 1, 1, 2, 0]
    probs = [(0.7, 0.2, 0.1), (0.3, 0.5, 0.2), (0.2, 0.6, 0.2), (0.3, 0.5, 0.2), (0.1, 0.2, 0.7),
             (0.5, 0.1, 0.4)]
    rows = [("m", levels[t], levels[p], *pr) for t, p, pr in zip(truth, pred, probs)]
    return spark.createDataFrame(rows, "model string, truth string, prediction string, "
                                       "P_HIGH double, P_MEDIUM double, P_NO_RISK double")


def test_metric_examples(spark):
    ev = _example_eval(spark)
    f1 = {r["class"]: r["f1"] for r in metrics.class_report(ev).collect()}
    assert f1["High Risk"] == pytest.approx(0.5)
    assert f1["Medium Risk"] == pytest.approx(0.8)
    assert f1["No Risk"] == pytest.approx(2 / 3)
    assert f1["weighted avg"] == pytest.approx(0.655556, abs=1e-6)
    assert metrics.accuracy(ev).first()["accuracy"] == pytest.approx(4 / 6)
    auc = {r["class"]: r["auc"] for r in metrics.class_auc(ev).collect()}
    assert auc == pytest.approx({"High Risk": 0.8125, "Medium Risk": 0.9375, "No Risk": 1.0})
    m = metrics.multiclass_auc(metrics.class_auc(ev)).first()
    assert m["auc_weighted"] == pytest.approx(0.916667, abs=1e-6)
    approx = {r["class"]: r["auc"] for r in metrics.approx_class_auc(ev).collect()}
    assert approx == pytest.approx(auc, abs=0.005)
    cells = {(r["true_level"], r["predicted_level"]): r["n"]
             for r in metrics.confusion_matrix(ev).collect()}
    assert len(cells) == 9 and cells[("High Risk", "Medium Risk")] == 1
