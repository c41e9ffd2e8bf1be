"""Visits: a user's clicks cut wherever more than a given time passes between two of them.

Equal clicks of a second are one row with a count.  A user's rows are then put in order
within slices of a day only, so the most active user is spread over many tasks too; small
sums over the slices say how the visits of a slice continue those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.sources.tables import USER

# Seconds without a click that still belong to a visit.
MAX_PAUSE = 1800
SLICE = 86_400
# Stands for the category before a visit's first click and after its last.
OUTSIDE = -1


def number_sessions(valid: DataFrame, max_pause: int = MAX_PAUSE) -> DataFrame:
    """(usrid, epoch, category, clicks, session, came_from): a user's clicks of each second and category.

    ``session`` is the number of their visit, from 1 by time.  ``came_from`` is the category of the
    click before, NULL at the start of a visit; clicks of a second count as ordered by category.
    """
    seconds = valid.groupBy(USER, "epoch", "category", F.floor(F.col("epoch") / SLICE).alias("_slice")).agg(
        F.count(F.lit(1)).alias("clicks"))
    order = F.struct("epoch", "category")
    slices = seconds.groupBy(USER, "_slice").agg(F.min("epoch").alias("_from"), F.max(order).alias("_last"))
    days = Window.partitionBy(USER).orderBy("_slice")
    joined = F.coalesce(F.col("_from") - F.lag("_last.epoch").over(days) <= max_pause, F.lit(False))
    # Where a visit runs on from the slice before, its last click is the one before this slice.
    slices = slices.select(USER, "_slice", F.when(joined, F.lag("_last").over(days)).alias("_carried"))
    ordered = Window.partitionBy(USER, "_slice").orderBy("epoch", "category")
    rows = seconds.join(slices, [USER, "_slice"]).withColumn("_previous", F.coalesce(F.lag(order).over(ordered), "_carried"))
    goes_on = F.coalesce(F.col("epoch") - F.col("_previous.epoch") <= max_pause, F.lit(False))
    rows = rows.withColumn("_starts", (~goes_on).cast("long")).withColumn("came_from", F.when(goes_on, F.col("_previous.category")))
    earlier = F.coalesce(F.sum("_n").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = rows.groupBy(USER, "_slice").agg(F.sum("_starts").alias("_n")).select(USER, "_slice", earlier.alias("_earlier"))
    within = F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("_within", within).join(starts, [USER, "_slice"]).select(
        USER, "epoch", "category", "clicks", (F.col("_earlier") + F.col("_within")).alias("session"), "came_from")


def session_table(sessions: DataFrame) -> DataFrame:
    """One row per visit of ``number_sessions``: first and last click, clicks and distinct categories."""
    by_category = sessions.groupBy(USER, "session", "category").agg(
        F.min("epoch").alias("start_epoch"), F.max("epoch").alias("end_epoch"), F.sum("clicks").alias("clicks"))
    return by_category.groupBy(USER, "session").agg(
        F.min("start_epoch").alias("start_epoch"), F.max("end_epoch").alias("end_epoch"), F.sum("clicks").alias("clicks"),
        F.count(F.lit(1)).alias("categories"))


def category_moves(sessions: DataFrame) -> DataFrame:
    """(from_category, to_category, moves, users, share) over the visits of ``number_sessions``; -1 is outside a visit."""
    steps = sessions.groupBy(USER, F.coalesce("came_from", F.lit(OUTSIDE).cast("long")).alias("from_category"), F.col("category").alias("to_category")).agg(
        F.count(F.lit(1)).alias("moves"))
    # All clicks of one second on one category but the first come from that category.
    stays = sessions.filter("clicks > 1").groupBy(USER, F.col("category").alias("from_category"), F.col("category").alias("to_category")).agg(
        F.sum(F.col("clicks") - 1).alias("moves"))
    last = sessions.groupBy(USER, "session").agg(F.max(F.struct("epoch", "category")).alias("_last"))
    ends = last.groupBy(USER, F.col("_last.category").alias("from_category"), F.lit(OUTSIDE).cast("long").alias("to_category")).agg(
        F.count(F.lit(1)).alias("moves"))
    by_user = steps.unionByName(stays).unionByName(ends).groupBy("from_category", "to_category", USER).agg(F.sum("moves").alias("moves"))
    moves = by_user.groupBy("from_category", "to_category").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("users"))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_category")))
