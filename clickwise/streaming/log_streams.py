"""Structured Streaming versions of the per-user and per-day log jobs.

The training log is read as a file stream and parsed with the same column
expressions as the batch jobs.  Aggregates run as streaming ``groupBy`` with
state kept in the checkpoint, in update mode: each micro-batch emits the
current totals of the keys it touched, and ``foreachBatch`` writes them as one
folder per batch id.  Rewriting a batch after a restart replaces that folder,
so a replayed batch is written exactly once; the current result is the latest
row per key over all batch folders.  No watermark is set, so late rows update
their key like any other row.

Keys that grow with the log itself (user and date, user and second) would fill the
executors' memory as streaming state.  Their totals lie in the batch folders alone: each
micro-batch writes what it adds, and the result sums the folders.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.operators.clicks import PARSED_COLUMNS, parse_log, valid_clicks, week_of
from clickwise.operators.ordering import gap_stats_from_runs
from clickwise.session import is_local_path, new_run_id, work_path
from clickwise.sources.tables import SRC_FILE, SRC_ROW, USER

CHANNELS = (0, 1, 2)


# Each micro-batch commits the state of every shuffle partition, so small files are read together up to this size.
BATCH_BYTES = 512 << 20


def log_stream(spark: SparkSession, data_dir: str, table: str = "log_train", bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """The raw rows of ``<data_dir>/<table>.parquet`` as a file stream.

    A folder of part files streams in micro-batches of ``bytes_per_trigger``, or one file if
    that is larger; a single file streams from its parent folder through a file-name filter.
    """
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger)
    if is_local_path(path) and os.path.isfile(path.replace("file:", "", 1)):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)
    return reader.parquet(path)


def all_parsed_stream(raw: DataFrame, source: str = "train") -> DataFrame:
    """Every parsed row of a raw log stream, valid or not (no row identity is needed here)."""
    raw = (raw.withColumn("source", F.lit(source))
           .withColumn(SRC_FILE, F.lit(0).cast("bigint")).withColumn(SRC_ROW, F.lit(None).cast("bigint")))
    return parse_log(raw)


def parsed_stream(raw: DataFrame) -> DataFrame:
    """Valid parsed clicks of a raw log stream."""
    return valid_clicks(all_parsed_stream(raw))


def activity_updates(clicks: DataFrame) -> DataFrame:
    """Per user: valid clicks, latest epoch, first and last day of month."""
    return clicks.groupBy(USER).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.max("epoch").cast("bigint").alias("last_epoch"),
        F.min("day").cast("int").alias("first_day"),
        F.max("day").cast("int").alias("last_day"),
    )


def channel_updates(clicks: DataFrame, channels=CHANNELS) -> DataFrame:
    """Per user: valid clicks on each listed channel (other channels count nowhere)."""
    return clicks.groupBy(USER).agg(*[
        F.sum(F.when(F.col("tch_typ") == c, 1).otherwise(0)).cast("bigint").alias(f"channel_{c}")
        for c in channels
    ])


def week_updates(clicks: DataFrame, weeks=(1, 2, 3, 4)) -> DataFrame:
    """Per user with a click inside the four weeks: clicks in each week, 0 when none."""
    counts = clicks.withColumn("week", week_of("day")).groupBy(USER).agg(*[
        F.sum(F.when(F.col("week") == w, 1).otherwise(0)).cast("bigint").alias(f"p{w}_count") for w in weeks
    ])
    # Users are left out after counting: a filter on the week before it would parse each row several times.
    return counts.filter(F.greatest(*[f"p{w}_count" for w in weeks]) > 0)


def user_day_updates(clicks: DataFrame) -> DataFrame:
    """Per calendar date and user: valid clicks.  The daily report sums these."""
    return clicks.groupBy(F.to_date("event_time").alias("event_date"), USER).agg(
        F.count(F.lit(1)).alias("clicks"))


def run_update_stream(updates: DataFrame, table_path: str, checkpoint: str) -> None:
    """Run an update-mode aggregate until the source is drained, writing each
    micro-batch under ``table_path/batch=<id>``.  Calling it again with the same
    checkpoint resumes after the last committed batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_partial_stream(clicks: DataFrame, totals: Callable[[DataFrame], DataFrame], table_path: str, checkpoint: str) -> None:
    """Drain the source, writing each micro-batch's own ``totals`` under ``table_path/batch=<id>``.

    A replayed batch replaces its folder, so the sum over all folders counts each click once."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        totals(batch).write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    query = (
        clicks.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_per_key(spark: SparkSession, table_path: str, keys: list[str]) -> DataFrame:
    """The newest row per key over all batch folders of an update table."""
    rows = spark.read.parquet(table_path)
    newest = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return rows.withColumn("_rank", F.row_number().over(newest)).filter("_rank = 1").drop("_rank", "batch")


def _run(spark: SparkSession, data_dir: str, name: str, build, keys: list[str],
         run_id: str | None = None) -> DataFrame:
    run_id = run_id or new_run_id()
    table = work_path(spark, "streams", name, run_id, "table")
    checkpoint = work_path(spark, "streams", name, run_id, "checkpoint")
    run_update_stream(build(parsed_stream(log_stream(spark, data_dir))), table, checkpoint)
    return latest_per_key(spark, table, keys)


def _run_partial(spark: SparkSession, data_dir: str, name: str, totals: Callable[[DataFrame], DataFrame],
                 run_id: str | None = None) -> DataFrame:
    """The click totals that every micro-batch added, one row per batch and key."""
    run_id = run_id or new_run_id()
    table = work_path(spark, "streams", name, run_id, "table")
    checkpoint = work_path(spark, "streams", name, run_id, "checkpoint")
    run_partial_stream(log_stream(spark, data_dir), lambda raw: totals(parsed_stream(raw)), table, checkpoint)
    return spark.read.parquet(table).drop("batch")


def stream_user_activity(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Per user with a valid click: count, latest epoch, first and last day, from the streamed training log."""
    out = _run(spark, data_dir, "user_activity", activity_updates, [USER], run_id)
    return out.select(USER, "n_events", "last_epoch", "first_day", "last_day")


def stream_channel_counts(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Per user with a valid click: clicks on channels 0, 1 and 2, from the streamed training log."""
    out = _run(spark, data_dir, "channel_counts", channel_updates, [USER], run_id)
    return out.select(USER, *[f"channel_{c}" for c in CHANNELS])


def stream_daily_counts(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Per calendar date: valid clicks and distinct users, from the streamed training log.

    The stream writes (date, user) click totals; distinct users per date are the
    number of (date, user) keys, counted when the result is read.
    """
    added = _run_partial(spark, data_dir, "daily_counts", user_day_updates, run_id)
    per_user = added.groupBy("event_date", USER).agg(F.sum("clicks").alias("clicks"))
    return per_user.groupBy("event_date").agg(
        F.sum("clicks").cast("bigint").alias("clicks"), F.count(F.lit(1)).alias("users"))


def stream_week_counts(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Per user with a valid click inside the four weeks: clicks per week, from the streamed training log."""
    out = _run(spark, data_dir, "week_counts", week_updates, [USER], run_id)
    return out.select(USER, *[f"p{w}_count" for w in (1, 2, 3, 4)])


STREAM_PARSED_COLUMNS = tuple(c for c in PARSED_COLUMNS if c != "source")


def stream_parse_click_log(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Parse the streamed training log; valid rows go to a clean sink and invalid
    rows, with their reason, to a quarantine sink.

    Each micro-batch is written under ``batch=<id>`` in both sinks, replacing
    what a replay of that batch wrote before, and the checkpoint records which
    input files were consumed; a restart therefore neither loses nor repeats
    rows.  The result is both sinks read back together.
    """
    run_id = run_id or new_run_id()
    clean = work_path(spark, "streams", "parse", run_id, "clean")
    quarantine = work_path(spark, "streams", "parse", run_id, "quarantine")
    checkpoint = work_path(spark, "streams", "parse", run_id, "checkpoint")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Reading the raw rows twice costs less than caching the parsed ones; the second pass parses rejected rows only.
        parsed = all_parsed_stream(batch).select(*STREAM_PARSED_COLUMNS)
        parsed.filter(F.col("is_valid")).write.mode("overwrite").parquet(f"{clean}/batch={batch_id}")
        parsed.filter(~F.col("is_valid")).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")

    query = (
        log_stream(spark, data_dir).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    both = spark.read.parquet(clean).unionByName(spark.read.parquet(quarantine))
    return both.select(*STREAM_PARSED_COLUMNS)


def stream_hourly_clicks_watermarked(spark: SparkSession, data_dir: str, run_id: str | None = None,
                                     delay: str = "1 day") -> DataFrame:
    """Clicks per wall-clock hour and channel from the streamed training log.

    An hour is written once the watermark (latest click time seen minus
    ``delay``) passes its end; rows arriving for an hour already behind the
    watermark are dropped, as a watermarked aggregate does.  Hours still open
    when the stream stops are not in the result.
    """
    run_id = run_id or new_run_id()
    table = work_path(spark, "streams", "hourly", run_id, "table")
    checkpoint = work_path(spark, "streams", "hourly", run_id, "checkpoint")
    clicks = parsed_stream(log_stream(spark, data_dir)).withColumn("ts", F.col("event_time").cast("timestamp"))
    hourly = (
        clicks.withWatermark("ts", delay)
        .groupBy(F.window("ts", "1 hour").alias("w"), "tch_typ")
        .agg(F.count(F.lit(1)).alias("clicks"))
        .select(F.col("w.start").cast("timestamp_ntz").alias("hour_start"), "tch_typ", "clicks")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    query = (
        hourly.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = "hour_start TIMESTAMP_NTZ, tch_typ INT, clicks BIGINT, batch INT"
    return spark.read.schema(schema).parquet(table).drop("batch")


def second_updates(clicks: DataFrame) -> DataFrame:
    """Per user and click second: valid clicks.  Gap statistics are read from these runs."""
    return clicks.groupBy(USER, "epoch").agg(F.count(F.lit(1)).alias("clicks"))


def stream_gap_stats(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Per user with a valid click: mean, sample deviation, min and max gap between
    consecutive clicks, from the streamed training log.

    The stream writes click counts per (user, second), so a late click that falls
    between two earlier ones lands in its own run; the gaps are taken in epoch
    order when the result is read, exactly as the batch statistics do.
    """
    added = _run_partial(spark, data_dir, "gap_runs", second_updates, run_id)
    # Dealt by user once, for the sums as well as for the order of each user's seconds.
    runs = added.repartition(USER).groupBy(USER, "epoch").agg(F.sum("clicks").alias("clicks"))
    ordered = runs.withColumn("next_epoch", F.lead("epoch").over(Window.partitionBy(USER).orderBy("epoch")))
    return gap_stats_from_runs(ordered)
