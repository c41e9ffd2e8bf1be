"""Monitoring and exploration jobs over the raw inputs and the parsed log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.operators import features as feat
from clickwise.operators import reports as rep
from clickwise.operators.clicks import PARSED_COLUMNS
from clickwise.plans.context import JobContext, zero
from clickwise.sources.tables import INPUT_TABLES, USER, read_table

TOP_CLICKERS = 20
HEAVY_HITTER_SHARE = 0.01


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (source, validity reason) with users, unlisted channels and exact repeats."""
    ctx = JobContext(spark, data_dir)
    return rep.log_quality(ctx.parsed.select(*PARSED_COLUMNS))


def label_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct-user counts of eleven coverage checks between the six inputs."""
    ctx = JobContext(spark, data_dir)
    i = ctx.inputs
    logs = i.log_train.select(USER).unionByName(i.log_test.select(USER))
    return rep.label_coverage(i.profile_train, i.profile_test, i.flag_train, i.submit_sample, logs)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rows, non-NULL and NaN counts of every column of the six inputs."""
    return rep.column_profile({name: read_table(spark, data_dir, name) for name in INPUT_TABLES})


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct level-1 categories of valid clicks, with clicks, users and their rank."""
    ctx = JobContext(spark, data_dir)
    return _vocabulary(ctx)


def _vocabulary(ctx: JobContext) -> DataFrame:
    counts = rep.counts_with_users(ctx.valid, ["category"])
    # One row per category: the window runs over the vocabulary, not over clicks.
    return counts.withColumn("rank", F.row_number().over(Window.orderBy("category")).cast("int")).select(
        "category", "rank", "clicks", "users")


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks and distinct users per calendar date and channel."""
    ctx = JobContext(spark, data_dir)
    valid = ctx.valid.withColumn("event_date", F.to_date("event_time"))
    return rep.counts_with_users(valid, ["event_date", "tch_typ"])


def path_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks and distinct users per (category, level2, level3) page path."""
    ctx = JobContext(spark, data_dir)
    return rep.counts_with_users(ctx.valid, ["category", "level2", "level3"])


def top_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty users with most valid clicks (smaller usrid first on ties).

    Per-user counts come from a partial aggregation; the top 20 is a
    per-partition top-k merged on the driver (TakeOrderedAndProject).
    """
    ctx = JobContext(spark, data_dir)
    per_user = ctx.valid.groupBy(USER).agg(F.count(F.lit(1)).alias("clicks"))
    total = ctx.valid.count()
    top = per_user.orderBy(F.desc("clicks"), USER).limit(TOP_CLICKERS)
    top = top.join(ctx.users.withColumn("_p", F.lit(True)), USER, "left")
    w = Window.orderBy(F.desc("clicks"), USER)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), USER, F.col("clicks").cast("bigint"),
        (F.col("clicks") / F.lit(max(total, 1))).alias("share"),
        F.coalesce("_p", F.lit(False)).alias("has_profile"),
    )


def prepare_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile user once with source, label or roster sentinel, activity and top hour, written as a table."""
    ctx = JobContext(spark, data_dir)
    return ctx.publish("user_table", user_table(ctx))


def user_table(ctx: JobContext) -> DataFrame:
    parsed = ctx.parsed
    users = ctx.profiles.select(USER, "source")
    summary = feat.click_summary(parsed).select(USER, F.lit(1).alias("_seen"))
    hours = feat.top_value(feat.long_counts(parsed.filter("is_valid"), "hour"), "hour", "top_hour")
    return (
        users.join(ctx.labels, USER, "left")
        .join(summary, USER, "left")
        .join(hours.select(USER, "top_hour"), USER, "left")
        .select(USER, "source", F.col("flag").cast("int"),
                F.coalesce("_seen", F.lit(0)).cast("int").alias("is_active"), "top_hour")
    )


def split_activity_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled versus roster population: size, labels, activity and clicks."""
    ctx = JobContext(spark, data_dir)
    users = user_table(ctx)
    counts = ctx.valid.groupBy(USER).agg(F.count(F.lit(1)).alias("n_events"))
    joined = users.join(counts, USER, "left")
    active = F.count_if(F.col("is_active") == 1)
    return joined.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.count_if(F.col("flag").isin(0, 1)).cast("bigint").alias("labelled"),
        F.count_if(F.col("flag") == -1).cast("bigint").alias("roster"),
        active.cast("bigint").alias("active"),
        F.sum(zero("n_events")).cast("bigint").alias("valid_clicks"),
    ).withColumn("clicks_per_active", F.try_divide(F.col("valid_clicks").cast("double"), F.col("active")))


def positive_rate_by_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive label rate of labelled users grouped by their favourite category."""
    ctx = JobContext(spark, data_dir)
    labelled = ctx.inputs.profile_train.select(USER).join(ctx.inputs.flag_train.select(USER, "flag"), USER)
    top = feat.top_value(feat.long_counts(ctx.valid, "category"), "category", "top_category")
    return labelled.join(top.select(USER, "top_category"), USER, "left").groupBy("top_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.count_if(F.col("flag") == 1).cast("bigint").alias("positives"),
    ).withColumn("positive_rate", F.col("positives") / F.col("users"))


# --- approximate aggregates ------------------------------------------------

APPROX_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_users_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per category (HyperLogLog++, 1% relative deviation)."""
    ctx = JobContext(spark, data_dir)
    return ctx.valid.groupBy("category").agg(
        F.approx_count_distinct(USER, APPROX_RSD).cast("bigint").alias("users_est"))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact clicks and estimated distinct users per calendar date."""
    ctx = JobContext(spark, data_dir)
    return ctx.valid.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("clicks"),
        F.approx_count_distinct(USER, APPROX_RSD).cast("bigint").alias("users_est"))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile user with gaps: approximate median and 90th percentile of gaps.

    percentile_approx merges per-partition quantile summaries, so a very
    active user is summarised map-side; rank error is n / 10000.
    """
    from clickwise.operators.ordering import click_gaps, epoch_runs

    ctx = JobContext(spark, data_dir)
    gaps = click_gaps(epoch_runs(ctx.valid)).filter(F.col("gap").isNotNull()).join(ctx.users, USER, "left_semi")
    q = F.percentile_approx("gap", [0.5, 0.9], QUANTILE_ACCURACY)
    return gaps.groupBy(USER).agg(F.count(F.lit(1)).cast("bigint").alias("n_gaps"), q.alias("_q")).select(
        USER, "n_gaps", F.col("_q")[0].cast("bigint").alias("gap_p50"), F.col("_q")[1].cast("bigint").alias("gap_p90"))


def approx_category_heavy_hitters(spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Categories holding at least ``share`` of valid clicks.

    Categories are few, so exact counts cost one partially aggregated pass
    (each task ships at most one row per category) and satisfy any error
    bound; the threshold uses the exact total.
    """
    ctx = JobContext(spark, data_dir)
    counts = ctx.valid.groupBy("category").agg(F.count(F.lit(1)).alias("clicks_est"))
    total = F.sum("clicks_est").over(Window.partitionBy())
    return counts.withColumn("_total", total).filter(F.col("clicks_est") >= F.lit(share) * F.col("_total")).select(
        "category", F.col("clicks_est").cast("bigint"))
