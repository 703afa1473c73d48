"""Keyed tables kept by streams."""

from pyspark.sql import functions as F

from sparkrisk.streaming.sinks import EpochLog


def test_many_batches_stay_few_folders(spark, tmp_path):
    root, expected = str(tmp_path / "table"), {}
    for epoch in range(25):
        rows = [(key, epoch * 100 + key) for key in range(epoch % 7, 10, 3)]
        expected |= dict(rows)
        log = EpochLog(spark, root)  # a restart keeps nothing in memory
        log.upsert(spark.createDataFrame(rows, "id long, value long"), epoch, ["id"], merge_after=4)
        # The same batch again, as after a failure, changes nothing.
        log.upsert(spark.createDataFrame([(0, -1)], "id long, value long"), epoch, ["id"], merge_after=4)
        assert len(log.committed()) <= 4
    assert dict(map(tuple, EpochLog(spark, root).latest_by(["id"]).collect())) == expected


def test_appended_batches_are_read_in_one_scan(spark, tmp_path):
    log = EpochLog(spark, str(tmp_path / "log"))
    assert log.read() is None
    for epoch in (3, 1, 1):
        log.write(spark.range(epoch), epoch)
    assert {r["_epoch"]: r["count"] for r in log.read().groupBy("_epoch").count().collect()} == {1: 1, 3: 3}
    assert log.read().agg(F.count("*")).first()[0] == 4
