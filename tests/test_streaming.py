"""Streamed log aggregates equal the batch aggregates over the whole table,
and a restart from the same checkpoint does not count rows twice."""

import os

import pytest
from pyspark.sql import functions as F

from clickwise.operators.clicks import parse_log, valid_clicks
from clickwise.session import work_path
from clickwise.streaming import log_streams


def _batch_clicks(spark, folder):
    return valid_clicks(parse_log(spark.read.parquet(f"{folder}/log_train.parquet")))


def _rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stream_user_activity_equals_batch(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    got = log_streams.stream_user_activity(spark, folder)
    want = log_streams.activity_updates(_batch_clicks(spark, folder))
    assert _rows(got, "usrid") == _rows(want.select(*got.columns), "usrid")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stream_channel_counts_equals_batch(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    got = log_streams.stream_channel_counts(spark, folder)
    want = log_streams.channel_updates(_batch_clicks(spark, folder))
    assert _rows(got, "usrid") == _rows(want.select(*got.columns), "usrid")


def test_stream_daily_counts_equals_batch(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = log_streams.stream_daily_counts(spark, folder)
    want = _batch_clicks(spark, folder).groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("usrid").alias("users"))
    assert _rows(got, "event_date") == _rows(want, "event_date")


def test_restart_does_not_double_count(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = _rows(log_streams.stream_user_activity(spark, folder, run_id="restart-test"), "usrid")
    again = _rows(log_streams.stream_user_activity(spark, folder, run_id="restart-test"), "usrid")
    assert first == again


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stream_week_counts_equals_batch(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    got = log_streams.stream_week_counts(spark, folder)
    want = log_streams.week_updates(_batch_clicks(spark, folder))
    assert _rows(got, "usrid") == _rows(want.select(*got.columns), "usrid")


def test_stream_parse_keeps_every_row_once(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    cols = list(log_streams.STREAM_PARSED_COLUMNS)
    got = log_streams.stream_parse_click_log(spark, folder, run_id="parse-restart").select(*cols)
    again = log_streams.stream_parse_click_log(spark, folder, run_id="parse-restart").select(*cols)
    want = parse_log(spark.read.parquet(f"{folder}/log_train.parquet")).select(*cols)
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)
    assert got.count() == again.count()


def test_watermarked_hours_never_exceed_batch_counts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = log_streams.stream_hourly_clicks_watermarked(spark, folder)
    hours = _batch_clicks(spark, folder).groupBy(
        F.date_trunc("hour", F.col("event_time")).alias("hour_start"), "tch_typ").agg(F.count(F.lit(1)).alias("n"))
    hours = hours.withColumnRenamed("hour_start", "h").withColumnRenamed("tch_typ", "c")
    same = (got["hour_start"] == hours["h"]) & got["tch_typ"].eqNullSafe(hours["c"])
    joined = got.join(hours, same, "left")
    assert joined.filter(F.col("n").isNull() | (F.col("clicks") > F.col("n"))).count() == 0
    assert got.count() > 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stream_gap_stats_equals_batch(spark, name):
    from clickwise.operators.ordering import epoch_runs, gap_stats_from_runs

    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    got = log_streams.stream_gap_stats(spark, folder)
    want = gap_stats_from_runs(epoch_runs(_batch_clicks(spark, folder)))
    g = {r["usrid"]: r for r in got.collect()}
    w = {r["usrid"]: r for r in want.collect()}
    assert set(g) == set(w)
    for user, row in w.items():
        for col in ("gap_mean", "gap_std", "gap_min", "gap_max"):
            a, b = g[user][col], row[col]
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b)), (user, col)


def test_users_without_a_click_in_the_weeks_have_no_week_counts(spark):
    clicks = spark.createDataFrame([(1, 2), (2, 3), (2, 4), (2, 31)], "usrid long, day int")
    assert _rows(log_streams.week_updates(clicks), "usrid") == [(2, 1, 0, 0, 1)]


@pytest.fixture(scope="module")
def log_of_files(spark, data_dir, tmp_path_factory):
    """A folder whose training log has six small files."""
    folder = str(tmp_path_factory.mktemp("files"))
    spark.read.parquet(f"{data_dir}/log_train.parquet").repartition(6).write.parquet(f"{folder}/log_train.parquet")
    return folder


@pytest.mark.parametrize("job, name", [
    ("stream_parse_click_log", "parse"),
    ("stream_channel_counts", "channel_counts"),
    ("stream_daily_counts", "daily_counts"),
    ("stream_gap_stats", "gap_runs"),
    ("stream_hourly_clicks_watermarked", "hourly"),
    ("stream_user_activity", "user_activity"),
    ("stream_week_counts", "week_counts"),
])
def test_small_files_are_streamed_together(spark, log_of_files, job, name):
    getattr(log_streams, job)(spark, log_of_files, run_id="small-files")
    reads = work_path(spark, "streams", name, "small-files", "checkpoint", "sources", "0").removeprefix("file://")
    assert [f for f in os.listdir(reads) if not f.startswith(".")] == ["0"]


@pytest.mark.parametrize("job, name", [("stream_daily_counts", "daily_counts"), ("stream_gap_stats", "gap_runs")])
def test_keys_that_grow_with_the_log_are_no_streaming_state(spark, data_dir, job, name):
    getattr(log_streams, job)(spark, data_dir, run_id="no-state")
    checkpoint = work_path(spark, "streams", name, "no-state", "checkpoint").removeprefix("file://")
    assert os.path.exists(f"{checkpoint}/commits/0") and not os.path.exists(f"{checkpoint}/state")


def test_totals_of_several_batches_are_summed(spark, log_of_files, monkeypatch):
    want = _rows(log_streams.stream_gap_stats(spark, log_of_files), "usrid"), _rows(log_streams.stream_daily_counts(spark, log_of_files), "event_date")
    stream = log_streams.log_stream
    monkeypatch.setattr(log_streams, "log_stream", lambda spark, folder: stream(spark, folder, bytes_per_trigger=1))
    assert _rows(log_streams.stream_gap_stats(spark, log_of_files), "usrid") == want[0]
    assert _rows(log_streams.stream_daily_counts(spark, log_of_files), "event_date") == want[1]


def test_stream_parse_caches_no_rows(spark, data_dir, monkeypatch):
    cached = []
    kind = type(spark.range(1))
    persist = kind.persist
    monkeypatch.setattr(kind, "persist", lambda df, *level: cached.append(df) or persist(df, *level))
    log_streams.stream_parse_click_log(spark, data_dir)
    assert not cached
