"""Edge cases: changed inputs, one shuffle partition, absent classes, stray line ends."""

import shutil

import pytest

from clickwise.functions.parsing import wall_clock
from clickwise.operators import evaluation
from clickwise.operators.clicks import week_of
from clickwise.operators.ordering import forward_fill
from clickwise.plans.feature_table import build_features


@pytest.fixture
def one_partition(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_time_with_a_line_end_is_invalid(spark):
    rows = spark.createDataFrame([("2018-03-05 10:00:00",), ("2018-03-05 10:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(wall_clock("t")).collect()] == [False, True]


def test_weeks_by_day(spark):
    days = spark.createDataFrame([(d,) for d in (None, 1, 3, 4, 10, 11, 17, 18, 24, 25, 31)], "day int")
    assert [r[0] for r in days.select(week_of("day")).collect()] == [None, None, None, 1, 1, 2, 2, 3, 3, 4, 4]


def test_metrics_and_fill_with_one_shuffle_partition(one_partition):
    scores = one_partition.createDataFrame([(1, 0.9), (0, 0.4), (1, 0.4), (0, 0.1)], "flag int, score double")
    assert evaluation.exact_auc(scores, "flag", "score").first()["auc"] == 0.875
    rows = one_partition.createDataFrame([(1, None), (2, 5), (3, None)], "k int, v int")
    assert sorted(map(tuple, forward_fill(rows, "k", ["v"]).collect())) == [(1, None), (2, 5), (3, 5)]


def test_metrics_without_a_class_are_null(spark):
    scores = spark.createDataFrame([(1, 0.9), (1, 0.2)], "flag int, score double")
    assert evaluation.exact_auc(scores, "flag", "score").first()["auc"] is None
    assert evaluation.grid_auc(scores, "flag", "score").first()[0] is None
    assert evaluation.exact_auc(scores.limit(0), "flag", "score").first()["auc"] is None


def test_changed_inputs_rebuild_the_feature_table(spark, data_dir, tmp_path):
    folder = str(tmp_path / "inputs")
    shutil.copytree(data_dir, folder, copy_function=shutil.copyfile)
    first = build_features(spark, folder, reuse=True)
    rows = first.count()
    assert build_features(spark, folder, reuse=True).inputFiles() == first.inputFiles()
    profiles = spark.read.parquet(f"{folder}/profile_train.parquet").limit(10).toPandas()
    profiles.to_parquet(f"{folder}/profile_train.parquet")
    assert build_features(spark, folder, reuse=True).count() < rows
