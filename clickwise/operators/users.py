"""The user population: profile users, labels, roster sentinel and activity.

Profiles define the population: users seen only in labels or the log are not
part of any per-user output.  All joins here are left equi-joins on ``usrid``
between tables that hold one row per user, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.sources.tables import USER, attribute_columns, nan_to_null

ROSTER_FLAG = -1


def profile_users(profile_train: DataFrame, profile_test: DataFrame, with_attributes: bool = True) -> DataFrame:
    """One row per distinct user of both profiles.

    ``source`` is 'train' when the user is in ``profile_train``, else 'test';
    attributes come from that same row.  NaN attributes become NULL.
    """
    attrs = attribute_columns(profile_train) if with_attributes else []
    for c in attribute_columns(profile_test) if with_attributes else []:
        if c not in attrs:
            attrs.append(c)
    train = profile_train.select(USER, F.lit("train").alias("source"), F.lit(0).alias("_prio"),
                                 *[nan_to_null(c).cast("double").alias(c) if c in profile_train.columns
                                   else F.lit(None).cast("double").alias(c) for c in attrs])
    test = profile_test.select(USER, F.lit("test").alias("source"), F.lit(1).alias("_prio"),
                               *[nan_to_null(c).cast("double").alias(c) if c in profile_test.columns
                                 else F.lit(None).cast("double").alias(c) for c in attrs])
    both = train.unionByName(test)
    row = F.struct("source", *attrs)
    return (
        both.groupBy(USER)
        .agg(F.min_by(row, F.col("_prio")).alias("_row"))
        .select(USER, "_row.*")
    )


def user_labels(flag_train: DataFrame, roster: DataFrame) -> DataFrame:
    """Label per user: -1 for roster users, else the training flag (roster wins)."""
    flags = flag_train.select(USER, F.col("flag").cast("int").alias("flag"), F.lit(1).alias("_prio"))
    marks = roster.select(USER, F.lit(ROSTER_FLAG).alias("flag"), F.lit(0).alias("_prio"))
    return flags.unionByName(marks).groupBy(USER).agg(F.min_by("flag", "_prio").alias("flag"))


def attach(users: DataFrame, *blocks: DataFrame) -> DataFrame:
    """Left-join per-user blocks onto the population by ``usrid``."""
    out = users
    for block in blocks:
        out = out.join(block, USER, "left")
    return out


def log_users(parsed: DataFrame) -> DataFrame:
    """Distinct users with at least one log row, valid or not (partial aggregation)."""
    return parsed.select(USER).distinct()


def activity_flags(users: DataFrame, parsed: DataFrame) -> DataFrame:
    """``is_active`` = 1 if the user has any log row, valid or not, else 0."""
    active = log_users(parsed).withColumn("_seen", F.lit(1))
    return users.select(USER).join(active, USER, "left").select(
        USER, F.coalesce("_seen", F.lit(0)).cast("int").alias("is_active")
    )
