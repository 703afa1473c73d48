"""Derived tables are built once per application and inputs."""

from sparkrisk import jobs
from tests.compare import data_dir


def test_session_table_is_built_once(spark, tmp_path):
    spark.conf.set("sparkrisk.warehouse", str(tmp_path))
    try:
        calls = []

        def build(run):
            calls.append(run)
            spark.range(3).write.parquet(f"{run}/t")
            return f"{run}/t"

        d = data_dir("sf0.001")
        first = jobs._session_table(spark, d, "probe-table", build)
        second = jobs._session_table(spark, d, "probe-table", build)
        assert len(calls) == 1 and first.count() == second.count() == 3
        jobs._session_table(spark, data_dir("odd"), "probe-table", build)
        assert len(calls) == 2          # other inputs, other table
    finally:
        spark.conf.unset("sparkrisk.warehouse")


def test_input_fingerprint_separates_folders(spark):
    tables = ["application_record", "credit_record"]
    a = jobs._input_fingerprint(spark, data_dir("sf0.001"), tables)
    assert a == jobs._input_fingerprint(spark, data_dir("sf0.001"), tables)
    assert a != jobs._input_fingerprint(spark, data_dir("sf0.01"), tables)
