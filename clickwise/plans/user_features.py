"""Per-user feature jobs: each reads the six inputs of a data folder.

Profiles define the population; users who only click, or only have a label,
appear in no per-user output.  Long-form outputs (hours, categories) keep
only profile users through a left semi join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import features as feat
from clickwise.operators.clicks import PARSED_COLUMNS, week_window_events as _week_events
from clickwise.operators.ordering import click_gaps, epoch_runs, forward_fill, gap_stats_from_runs, number_clicks
from clickwise.operators.point_in_time import features_as_of
from clickwise.operators.sessions import category_moves, number_sessions, session_table
from clickwise.operators.users import activity_flags as _activity_flags
from clickwise.plans.context import JobContext, profile_only, zero
from clickwise.sources.tables import LOG_TABLES, USER

WEEK_IDS = (1, 2, 3, 4)


def parse_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both click logs as a stored table, one parsed row per raw row; invalid rows lie apart with their reason."""
    ctx = JobContext(spark, data_dir)
    return ctx.parsed.select(*PARSED_COLUMNS)


def activity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile user: 1 if the user has any log row (valid or not), else 0."""
    ctx = JobContext(spark, data_dir)
    return _activity_flags(ctx.users, ctx.parsed)


def user_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile user: number of valid clicks, repeats included, 0 if none."""
    ctx = JobContext(spark, data_dir)
    counts = ctx.valid.groupBy(USER).agg(F.count(F.lit(1)).alias("n_events"))
    return ctx.users.join(counts, USER, "left").select(USER, zero("n_events").cast("bigint").alias("n_events"))


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid click (all users): seconds to the user's next click, and its negation."""
    ctx = JobContext(spark, data_dir)
    return click_gaps(epoch_runs(ctx.valid))


def _gap_stats(ctx: JobContext) -> DataFrame:
    return gap_stats_from_runs(epoch_runs(ctx.valid))


def user_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile user: mean, sample deviation, min and max gap between clicks."""
    ctx = JobContext(spark, data_dir)
    return ctx.users.join(_gap_stats(ctx), USER, "left")


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile user: valid click count and gap statistics, NULL read as 0."""
    ctx = JobContext(spark, data_dir)
    counts = ctx.valid.groupBy(USER).agg(F.count(F.lit(1)).alias("n_events"))
    out = ctx.users.join(counts, USER, "left").join(_gap_stats(ctx), USER, "left")
    return out.select(
        USER,
        zero("n_events").cast("bigint").alias("n_events"),
        F.coalesce("gap_mean", F.lit(0.0)).alias("gap_mean"),
        F.coalesce("gap_std", F.lit(0.0)).alias("gap_std"),
        zero("gap_min").cast("bigint").alias("gap_min"),
        zero("gap_max").cast("bigint").alias("gap_max"),
    )


def _summary(ctx: JobContext) -> DataFrame:
    return ctx.users.join(feat.click_summary(ctx.parsed), USER, "left")


def user_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile user: valid clicks on channels 0, 1, 2 (NULL when none)."""
    ctx = JobContext(spark, data_dir)
    return _summary(ctx).select(USER, "channel_0", "channel_1", "channel_2")


def user_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(profile user, category) -> valid clicks, long form."""
    ctx = JobContext(spark, data_dir)
    return profile_only(feat.long_counts(ctx.valid, "category"), ctx.users)


def user_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(profile user, hour) -> valid clicks, long form."""
    ctx = JobContext(spark, data_dir)
    return profile_only(feat.long_counts(ctx.valid, "hour"), ctx.users)


def top_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile user: the hour with most valid clicks (lowest on ties) and its count."""
    ctx = JobContext(spark, data_dir)
    top = feat.top_value(feat.long_counts(ctx.valid, "hour"), "hour", "top_hour")
    return ctx.users.join(top, USER, "left")


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile user: the category with most valid clicks (lowest on ties) and its count."""
    ctx = JobContext(spark, data_dir)
    top = feat.top_value(feat.long_counts(ctx.valid, "category"), "category", "top_category")
    return ctx.users.join(top, USER, "left")


def top_hour_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour tied for a profile user's most clicks."""
    ctx = JobContext(spark, data_dir)
    counts = profile_only(feat.long_counts(ctx.valid, "hour"), ctx.users)
    return feat.top_ties(counts, "hour").select(USER, "hour", "clicks", "n_ties")


def top_category_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category tied for a profile user's most clicks."""
    ctx = JobContext(spark, data_dir)
    counts = profile_only(feat.long_counts(ctx.valid, "category"), ctx.users)
    return feat.top_ties(counts, "category").select(USER, "category", "clicks", "n_ties")


def reference_tie_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile user times all tied top hours times all tied top categories.

    The multiplication is a per-user join of two small tie lists (at most 24
    hours and one row per category each), never a join over raw clicks.
    """
    ctx = JobContext(spark, data_dir)
    hours = feat.top_ties(profile_only(feat.long_counts(ctx.valid, "hour"), ctx.users), "hour").select(USER, "hour")
    cats = feat.top_ties(profile_only(feat.long_counts(ctx.valid, "category"), ctx.users), "category").select(
        USER, "category")
    return ctx.users.join(hours, USER, "left").join(cats, USER, "left").select(USER, "hour", "category")


def user_day_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile user: smallest and largest day of month of valid clicks."""
    ctx = JobContext(spark, data_dir)
    return _summary(ctx).select(USER, "first_day", "last_day")


def user_last_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile user: epoch second of the latest valid click."""
    ctx = JobContext(spark, data_dir)
    return _summary(ctx).select(USER, "last_epoch")


def week_window_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks (all users) inside one of the four weeks, with the week number."""
    ctx = JobContext(spark, data_dir)
    return _week_events(ctx.parsed)


def _week_counts(ctx: JobContext) -> DataFrame:
    return _summary(ctx).select(USER, "n_events", *[f"p{w}_count" for w in WEEK_IDS])


def user_week_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile user: valid clicks in each of the four weeks (NULL when none)."""
    ctx = JobContext(spark, data_dir)
    return _week_counts(ctx).select(USER, *[f"p{w}_count" for w in WEEK_IDS])


def user_week_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile user: each week's share of the user's valid clicks."""
    ctx = JobContext(spark, data_dir)
    return feat.week_shares(_week_counts(ctx)).select(USER, *[f"p{w}_share" for w in WEEK_IDS])


def user_week_max_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile user and week: most clicks on any single category."""
    ctx = JobContext(spark, data_dir)
    return ctx.users.join(feat.week_max_repeat(ctx.parsed), USER, "left").select(
        USER, *[f"p{w}_max_repeat" for w in WEEK_IDS])


def week_metrics(ctx: JobContext) -> DataFrame:
    """Per profile user: counts, shares and max repeats of the four weeks (with NULLs)."""
    summary = ctx.users.join(feat.click_summary(ctx.parsed), USER, "left")
    return feat.week_shares(summary).join(feat.week_max_repeat(ctx.parsed), USER, "left")


def user_week_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile user: earlier-minus-later week differences after zero fill."""
    ctx = JobContext(spark, data_dir)
    deltas = feat.week_deltas(week_metrics(ctx))
    cols = [f"p{a}_p{b}_{m}_delta" for a, b in zip(WEEK_IDS, WEEK_IDS[1:]) for m in ("count", "share", "max_repeat")]
    return deltas.select(USER, *cols)


def _projections(ctx: JobContext) -> DataFrame:
    base = _summary(ctx).select(USER, "last_epoch").join(_gap_stats(ctx), USER, "left")
    return feat.projected_next_event(base)


def projected_next_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile user: last click plus the largest gap, and plus the mean gap."""
    ctx = JobContext(spark, data_dir)
    return _projections(ctx).select(USER, "next_epoch_by_max", "next_epoch_by_mean")


def next_event_due_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile user: is a projected next click inside the week after the month?"""
    ctx = JobContext(spark, data_dir)
    return feat.due_flags(_projections(ctx)).select(USER, "due_by_max", "due_by_mean")


def forward_fill_week_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week counts with each NULL taking the nearest smaller usrid's value in its column."""
    ctx = JobContext(spark, data_dir)
    counts = _week_counts(ctx).select(USER, *[f"p{w}_count" for w in WEEK_IDS])
    return forward_fill(counts, USER, [f"p{w}_count" for w in WEEK_IDS])


def sort_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks (all users) numbered 1..n per user in epoch order, written sorted by user and seq."""
    ctx = JobContext(spark, data_dir)
    return ctx.publish("ordered_log", number_clicks(ctx.valid).select(USER, "seq", "epoch", "n_user", "category", "tch_typ"), LOG_TABLES)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's visits: clicks with at most half an hour between two of them."""
    return session_table(number_sessions(JobContext(spark, data_dir).valid))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often users move from one page category to another within a visit, and where visits start and end (-1)."""
    return category_moves(number_sessions(JobContext(spark, data_dir).valid))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile user's click features as of four past dates, and the clicks of the week that followed."""
    ctx = JobContext(spark, data_dir)
    return features_as_of(ctx.users, ctx.valid)


# DuckDB SQL stating what user_event_counts returns, over views named after the
# six inputs.  A click is valid when its path has three or more dash-separated
# levels with a first level of decimal digits (any script), and its time is exact wall-clock text.
USER_EVENT_COUNTS_SQL = """
WITH clicks AS (
    SELECT usrid, evt_lbl, occ_tim FROM log_train
    UNION ALL
    SELECT usrid, evt_lbl, occ_tim FROM log_test
), valid AS (
    SELECT usrid FROM clicks
    WHERE len(string_split(evt_lbl, '-')) >= 3
      AND regexp_full_match(split_part(evt_lbl, '-', 1), '\\s*\\p{Nd}+\\s*')
      AND regexp_full_match(occ_tim, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(occ_tim, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), users AS (
    SELECT usrid FROM profile_train UNION SELECT usrid FROM profile_test
)
SELECT u.usrid, count(v.usrid)::BIGINT AS n_events
FROM users u LEFT JOIN valid v ON u.usrid = v.usrid
GROUP BY u.usrid
"""
