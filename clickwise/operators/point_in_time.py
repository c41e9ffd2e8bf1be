"""Each user's clicks as they were known on past dates, next to what followed.

Clicks are first counted by user, date and category.  All dates then read those counts: a
cutoff decides which of them it sees, so no further pass over the log is needed for another
date, and later clicks can't reach an earlier date's columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.sources.tables import USER

WEEK = 7
# The days after each of the four weeks.  The log ends with the last of them.
CUTOFFS = tuple(dt.date(2018, 3, 11) + dt.timedelta(weeks=k) for k in range(4))


def _per_cutoff(cutoffs: tuple[dt.date, ...], value) -> list[Column]:
    """One column ``_<k>_<name>`` for each of the named columns that ``value`` gives for cutoff k."""
    return [c.alias(f"_{k}_{name}") for k, day in enumerate(cutoffs) for name, c in value(F.lit(day)).items()]


def features_as_of(users: DataFrame, valid: DataFrame, cutoffs: tuple[dt.date, ...] = CUTOFFS,
                   log_end: dt.date = CUTOFFS[-1]) -> DataFrame:
    """One row per user and cutoff, from clicks dated before it; ``next_7d_clicks`` counts those of the week from it on.

    That count is NULL where the log, which covers the days before ``log_end``, doesn't hold the whole week.
    """
    daily = valid.join(users, USER, "left_semi").groupBy(USER, F.to_date("event_time").alias("date"), "category").agg(
        F.count(F.lit(1)).alias("n"))
    date, n = F.col("date"), F.col("n")

    def of_days(day: Column) -> dict[str, Column]:
        seen = date < day
        return {
            "n_events": F.sum(F.when(seen, n)),
            "clicks_7d": F.sum(F.when(seen & (date >= F.date_sub(day, WEEK)), n)),
            "active_days": F.count(F.when(seen, date)),
            "last": F.max(F.when(seen, date)),
            "next": F.sum(F.when(~seen & (date < F.date_add(day, WEEK)), n)),
        }

    days = daily.groupBy(USER, "date").agg(F.sum("n").alias("n")).groupBy(USER).agg(*_per_cutoff(cutoffs, of_days))
    known = daily.groupBy(USER, "category").agg(*_per_cutoff(cutoffs, lambda day: {"n": F.sum(F.when(date < day, n))}))
    tops = known.groupBy(USER).agg(*[
        # The most clicks and, of equal categories, the smallest.
        F.max(F.when(F.col(f"_{k}_n") > 0, F.struct(F.col(f"_{k}_n").alias("n"), (-F.col("category")).alias("c")))).alias(f"_{k}_top")
        for k in range(len(cutoffs))])
    counted = users.select(USER).join(days, USER, "left").join(tops, USER, "left")

    def row(k: int, day: dt.date) -> Column:
        def count(name: str) -> Column:
            return F.coalesce(F.col(f"_{k}_{name}"), F.lit(0)).cast("long")

        covered = day + dt.timedelta(days=WEEK) <= log_end
        return F.struct(
            F.lit(day).alias("cutoff_date"), count("n_events").alias("n_events"), count("clicks_7d").alias("clicks_7d"),
            count("active_days").alias("active_days"), F.datediff(F.lit(day), f"_{k}_last").alias("days_since_last"),
            (-F.col(f"_{k}_top.c")).alias("top_category"),
            (count("next") if covered else F.lit(None).cast("long")).alias("next_7d_clicks"))

    return counted.select(USER, F.explode(F.array(*[row(k, day) for k, day in enumerate(cutoffs)])).alias("_row")).select(USER, "_row.*")
