"""Stored tables and models: what readers get while, before and after a new version is written."""

import os

import pytest
from clickwise.plans.context import JobContext
from clickwise.sources.versions import newest, publish, versions


def test_a_write_that_stops_leaves_the_earlier_version(spark, tmp_path):
    path = f"file://{tmp_path}/table"
    assert newest(spark, path) is None
    first = publish(spark, path, spark.range(3).write.parquet)

    def stops(version):
        spark.range(9).write.parquet(version)
        raise OSError("made up for the test")

    with pytest.raises(OSError):
        publish(spark, path, stops)
    assert newest(spark, path) == first and spark.read.parquet(newest(spark, path)).count() == 3
    second = publish(spark, path, spark.range(5).write.parquet)
    assert versions(spark, path) == [first, second]


def test_changed_logs_are_parsed_anew_and_others_are_not(spark, data_dir, tmp_path):
    for name in os.listdir(data_dir):
        os.symlink(os.path.join(data_dir, name), tmp_path / name)
    folder = str(tmp_path)
    rows = JobContext(spark, folder).parsed.count()
    path = JobContext(spark, folder).path("parsed_log", ("log_train", "log_test"))
    assert JobContext(spark, folder).parsed.count() == rows and len(versions(spark, path)) == 1
    log = spark.read.parquet(f"{data_dir}/log_test.parquet")
    os.unlink(tmp_path / "log_test.parquet")
    log.limit(1).write.parquet(f"{folder}/log_test.parquet")
    assert JobContext(spark, folder).parsed.count() == rows - log.count() + 1
