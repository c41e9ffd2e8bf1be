"""Per-user behavioural features from the parsed click log.

Every aggregate here groups by the user key (plus a small dimension) and so
gets Spark's partial aggregation: rows are combined map-side before the
shuffle, which keeps a very active user from overloading one task.  Long-form
results hold at most 24 hours or one row per category per user, so the
second-level aggregates over them are bounded per user.

Single operators leave missing values NULL; the feature job applies the fill
policy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.clicks import HORIZON, WEEKS, valid_clicks, week_of
from clickwise.sources.tables import USER

CHANNELS = (0, 1, 2)


def _count_where(cond: Column) -> Column:
    """Number of rows meeting ``cond``, NULL (not 0) when there are none."""
    return F.sum(F.when(cond, F.lit(1)))


def click_summary(parsed: DataFrame, weeks=WEEKS, channels=CHANNELS) -> DataFrame:
    """One row per user of the log with its simple counts and bounds.

    raw_rows counts all rows (valid or not); n_events the valid clicks;
    channel_<c> and p<w>_count the valid clicks per listed channel and week,
    NULL when none; first_day/last_day the day-of-month bounds and
    last_epoch the latest epoch of valid clicks.
    """
    valid = F.col("is_valid")
    week = week_of("day", weeks)
    aggs = [
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(valid).alias("n_events"),
        *[_count_where(valid & (F.col("tch_typ") == c)).cast("bigint").alias(f"channel_{c}") for c in channels],
        *[_count_where(valid & (week == w)).cast("bigint").alias(f"p{w}_count") for w, _, _ in weeks],
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("epoch").alias("last_epoch"),
    ]
    return parsed.groupBy(USER).agg(*aggs)


def long_counts(valid: DataFrame, dim: str, name: str = "clicks") -> DataFrame:
    """(usrid, dim, clicks): valid clicks per user and value of ``dim``."""
    return valid.groupBy(USER, dim).agg(F.count(F.lit(1)).alias(name))


def category_counts(parsed: DataFrame) -> DataFrame:
    return long_counts(valid_clicks(parsed), "category")


def hour_counts(parsed: DataFrame) -> DataFrame:
    return long_counts(valid_clicks(parsed), "hour")


def top_value(counts: DataFrame, dim: str, out: str, clicks: str = "clicks") -> DataFrame:
    """Per user, the value of ``dim`` with the most clicks, the smallest on ties."""
    best = F.max(F.struct(F.col(clicks).alias("c"), (-F.col(dim)).alias("v")))
    return counts.groupBy(USER).agg(best.alias("_b")).select(
        USER, (-F.col("_b.v")).cast(counts.schema[dim].dataType).alias(out), F.col("_b.c").alias("top_clicks")
    )


def top_ties(counts: DataFrame, dim: str, clicks: str = "clicks") -> DataFrame:
    """Every value of ``dim`` tied for the user's most clicks, with the tie count."""
    user = Window.partitionBy(USER)
    tied = counts.withColumn("_max", F.max(clicks).over(user)).filter(F.col(clicks) == F.col("_max")).drop("_max")
    return tied.withColumn("n_ties", F.count(F.lit(1)).over(user))


def category_map(counts: DataFrame) -> DataFrame:
    """(usrid, category_counts MAP<category, clicks>) from long-form counts."""
    entries = F.map_from_entries(F.collect_list(F.struct("category", "clicks")))
    return counts.groupBy(USER).agg(entries.alias("category_counts"))


def week_max_repeat(parsed: DataFrame, weeks=WEEKS) -> DataFrame:
    """Per user and week, the largest number of clicks on one category (NULL if none)."""
    valid = valid_clicks(parsed).select(USER, "category", week_of("day", weeks).alias("week"))
    per = valid.filter(F.col("week").isNotNull()).groupBy(USER, "week", "category").agg(
        F.count(F.lit(1)).alias("n"))
    return per.groupBy(USER).agg(
        *[F.max(F.when(F.col("week") == w, F.col("n"))).alias(f"p{w}_max_repeat") for w, _, _ in weeks]
    )


def week_shares(frame: DataFrame, weeks=WEEKS) -> DataFrame:
    """Adds p<w>_share = p<w>_count / n_events: 0 for users with no clicks, NULL
    for an active user's empty week."""
    out = frame
    for w, _, _ in weeks:
        share = F.when(F.coalesce("n_events", F.lit(0)) == 0, F.lit(0.0)).otherwise(
            F.col(f"p{w}_count") / F.col("n_events"))
        out = out.withColumn(f"p{w}_share", share.cast("double"))
    return out


def week_deltas(frame: DataFrame, weeks=WEEKS) -> DataFrame:
    """Adds earlier-minus-later differences of count, share and max repeat for
    adjacent weeks, reading NULL as 0."""
    out = frame
    ids = [w for w, _, _ in weeks]
    for a, b in zip(ids, ids[1:]):
        for metric, kind in (("count", "bigint"), ("share", "double"), ("max_repeat", "bigint")):
            left = F.coalesce(F.col(f"p{a}_{metric}"), F.lit(0))
            right = F.coalesce(F.col(f"p{b}_{metric}"), F.lit(0))
            out = out.withColumn(f"p{a}_p{b}_{metric}_delta", (left - right).cast(kind))
    return out


def projected_next_event(frame: DataFrame) -> DataFrame:
    """Adds next_epoch_by_max/by_mean: last click plus the largest or mean gap.

    NULL gaps and NULL last_epoch read as 0; a mean gap of 0 gives 0 for both.
    The mean projection is truncated toward zero to whole seconds.
    """
    last = F.coalesce(F.col("last_epoch"), F.lit(0)).cast("bigint")
    mean = F.coalesce(F.col("gap_mean"), F.lit(0.0))
    gmax = F.coalesce(F.col("gap_max"), F.lit(0)).cast("bigint")
    zero = mean == 0
    return frame.withColumn(
        "next_epoch_by_max", F.when(zero, F.lit(0)).otherwise(last + gmax).cast("bigint")
    ).withColumn(
        "next_epoch_by_mean", F.when(zero, F.lit(0)).otherwise((last + mean).cast("bigint")).cast("bigint")
    )


def due_flags(frame: DataFrame, horizon=HORIZON) -> DataFrame:
    """Adds due_by_max/due_by_mean: 1 if the projection lies strictly inside the horizon."""
    lo, hi = horizon

    def inside(c: str) -> Column:
        return F.when((F.col(c) > lo) & (F.col(c) < hi), 1).otherwise(0).cast("int")

    return frame.withColumn("due_by_max", inside("next_epoch_by_max")).withColumn(
        "due_by_mean", inside("next_epoch_by_mean"))
