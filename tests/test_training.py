"""The whole training run on small tables leaves every output behind."""

import pytest

from sparkrisk.plans import training
from sparkrisk.plans.training import MODEL_ORDER, RunSettings, train_and_report
from sparkrisk.sources import FEATURES, read_table, read_table_keyed
from tests.compare import data_dir


@pytest.mark.parametrize("split_first", [False, True])
def test_training_run_writes_every_output(spark, tmp_path, split_first):
    d, run = data_dir("sf0.001"), str(tmp_path / "run")
    requests = read_table(spark, d, "scoring_requests")
    settings = RunSettings(forest_settings=2, boost_settings=1, folds=2, stump_rounds=5)
    out = train_and_report(spark, read_table_keyed(spark, d, "application_record"), read_table(spark, d, "credit_record"),
                           run, settings, split_first, requests)
    rows = {r["model"]: r for r in out["comparison"].collect()}
    assert sorted(rows) == sorted(MODEL_ORDER)
    assert all(0 <= r["f1_score"] <= 1 for r in rows.values())
    for name in MODEL_ORDER:
        importances = spark.read.parquet(f"{run}/importances/{name}")
        assert {r["feature"] for r in importances.collect()} == set(FEATURES)
        assert spark.read.parquet(f"{run}/models/{name}").count() > 0
    for name in ("labelled", "confusion_matrix", "class_report", "roc_curve", "comparison"):
        assert spark.read.parquet(f"{run}/{name}").count() > 0
    scored = spark.read.parquet(f"{run}/scored_requests").count()
    rejected = spark.read.parquet(f"{run}/rejected_requests").count()
    assert scored > 0 and scored + rejected == requests.select("REQUEST_ID").distinct().count()
    best = out["scores"].where("rank = 1").count()
    assert best == 2 and out["scores"].count() == 3


def test_a_stopped_run_goes_on_where_it_was(spark, tmp_path, monkeypatch):
    """The second start makes no finished stage again and ends with the table of a run in one go."""
    d = data_dir("sf0.001")
    settings = RunSettings(forest_settings=1, boost_settings=1, folds=2, stump_rounds=3)

    def start(folder):
        return train_and_report(spark, read_table_keyed(spark, d, "application_record"), read_table(spark, d, "credit_record"),
                                str(tmp_path / folder), settings)["comparison"].orderBy("model").collect()

    def stop(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(training, "fit_boosted_trees", stop)
        with pytest.raises(InterruptedError):
            start("stopped")
    assert (tmp_path / "stopped/models/AdaBoost").exists() and not (tmp_path / "stopped/models/XGBoost").exists()
    with monkeypatch.context() as m:
        for done in ("label_applicants", "impute_missing_values", "resample", "fit_stumps"):
            m.setattr(training, done, stop)
        found = start("stopped")
    assert found == start("whole")


def test_stages_do_not_broadcast_tables_for_their_small_files(spark, tmp_path):
    """A column of equal values takes next to no room in a file, however many rows it has."""
    from pyspark.sql import functions as F
    from sparkrisk.plans.runs import Run
    spark.range(0, 300_000, 1, 1).withColumn("text", F.repeat(F.lit("x"), 200)).write.parquet(f"{tmp_path}/rows")
    rows, plans = spark.read.parquet(f"{tmp_path}/rows"), []
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")

    def build():
        joined = rows.join(rows.withColumnRenamed("text", "other"), "id")
        plans.append(joined._jdf.queryExecution().executedPlan().toString())
        return joined.limit(5)

    assert Run(spark, f"{tmp_path}/run").table("joined", build).count() == 5
    assert "BroadcastHashJoin" not in plans[0] and "SortMergeJoin" in plans[0]
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before
