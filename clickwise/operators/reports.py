"""Monitoring aggregates over the inputs: quality, coverage and volume.

Distinct counts are computed in two explicit levels (group by the key and the
counted value, then by the key), so partial aggregation collapses repeated
rows and hot users before any shuffle and no Expand doubles the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.sources.tables import USER

LISTED_CHANNELS = (0, 1, 2)


def counts_with_users(df: DataFrame, keys: list[str], user: str = USER) -> DataFrame:
    """Rows and distinct users per ``keys`` (two-level distinct count)."""
    per_user = df.groupBy(*keys, user).agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy(*keys).agg(F.sum("_n").cast("bigint").alias("clicks"),
                                       F.count(F.lit(1)).cast("bigint").alias("users"))


def log_quality(parsed: DataFrame) -> DataFrame:
    """Rows, users, unlisted channels and exact repeats per (source, reason)."""
    reason = F.coalesce(F.col("reason"), F.lit("ok"))
    whole = parsed.select("source", reason.alias("reason"), USER, "evt_lbl", "occ_tim", "tch_typ")
    # Level 1: identical rows collapse (NULLs group together), copies counted.
    copies = whole.groupBy("source", "reason", USER, "evt_lbl", "occ_tim", "tch_typ").agg(
        F.count(F.lit(1)).alias("_n"))
    unlisted = F.col("tch_typ").isNull() | ~F.col("tch_typ").isin(*LISTED_CHANNELS)
    per_user = copies.groupBy("source", "reason", USER).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(unlisted, F.col("_n")).otherwise(0)).alias("_unlisted"))
    return per_user.groupBy("source", "reason").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.sum("_unlisted").cast("bigint").alias("unlisted_channel"),
        (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("repeated"),
    )


COVERAGE_CHECKS = (
    "train_labelled", "train_unlabelled", "label_no_profile", "roster_no_profile", "test_not_on_roster",
    "in_both_profiles", "positives", "negatives", "clickers_no_profile", "active_train", "active_test",
)


def label_coverage(profile_train: DataFrame, profile_test: DataFrame, flag_train: DataFrame,
                   roster: DataFrame, logs: DataFrame) -> DataFrame:
    """How profiles, labels, roster and logs cover each other, in distinct users.

    Every table contributes (usrid, marker) rows; one aggregation by user
    gives each user's membership, and one global aggregate counts the checks.
    """
    def marks(df: DataFrame, **flags) -> DataFrame:
        cols = {name: F.lit(False) for name in ("pt", "pe", "fl", "pos", "neg", "ro", "lg")}
        cols.update(flags)
        return df.select(USER, *[v.alias(k) for k, v in cols.items()])

    members = (
        marks(profile_train, pt=F.lit(True))
        .unionByName(marks(profile_test, pe=F.lit(True)))
        .unionByName(marks(flag_train, fl=F.lit(True), pos=F.col("flag") == 1, neg=F.col("flag") == 0))
        .unionByName(marks(roster, ro=F.lit(True)))
        .unionByName(marks(logs.select(USER).distinct(), lg=F.lit(True)))
        .groupBy(USER)
        .agg(*[F.max(F.coalesce(F.col(c), F.lit(False))).alias(c)
               for c in ("pt", "pe", "fl", "pos", "neg", "ro", "lg")])
    )
    pt, pe, fl, pos, neg, ro, lg = (F.col(c) for c in ("pt", "pe", "fl", "pos", "neg", "ro", "lg"))
    conds = {
        "train_labelled": pt & fl,
        "train_unlabelled": pt & ~fl,
        "label_no_profile": fl & ~pt & ~pe,
        "roster_no_profile": ro & ~pe,
        "test_not_on_roster": pe & ~ro,
        "in_both_profiles": pt & pe,
        "positives": pos,
        "negatives": neg,
        "clickers_no_profile": lg & ~pt & ~pe,
        "active_train": pt & lg,
        "active_test": pe & lg,
    }
    totals = members.agg(*[F.count_if(conds[k]).alias(k) for k in COVERAGE_CHECKS])
    stack = ", ".join(f"'{k}', `{k}`" for k in COVERAGE_CHECKS)
    return totals.selectExpr(f"stack({len(COVERAGE_CHECKS)}, {stack}) AS (check, users)").select(
        "check", F.col("users").cast("bigint"))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, rows, non-NULL and NaN counts per (table, column), one scan per table."""
    out = None
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(fields):
            aggs.append(F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}"))
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                aggs.append(F.count_if(F.isnan(F.col(f"`{f.name}`"))).alias(f"_nan{i}"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"_nan{i}"))
        one = df.agg(*aggs)
        rows = ", ".join(
            f"'{f.name}', {i + 1}, '{f.dataType.simpleString()}', _nn{i}, _nan{i}" for i, f in enumerate(fields))
        part = one.selectExpr(
            f"'{name}' AS table_name", "_rows",
            f"stack({len(fields)}, {rows}) AS (column_name, position, data_type, non_null, nan_count)",
        ).select(
            "table_name", "column_name", F.col("position").cast("int"), "data_type",
            F.col("_rows").cast("bigint").alias("rows"), F.col("non_null").cast("bigint"),
            F.col("nan_count").cast("bigint"),
        )
        out = part if out is None else out.unionByName(part)
    return out
