"""Split and metric jobs.

Metric jobs score labelled users with a stand-in score, the share of a user's
clicks made in the last week of the month (p4_share, NULL read as 0), so the
metrics can be checked without any model in the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import evaluation as ev
from clickwise.operators import features as feat
from clickwise.operators.splits import holdout_split as _holdout, stratified_folds as _folds
from clickwise.plans.context import JobContext
from clickwise.sources.tables import USER

FOLDS = 5
FOLD_SEED = 42
HOLDOUT_SEED = 1729
HOLDOUT_FRACTIONS = (0.1, 0.4)


def labelled_users(ctx: JobContext) -> DataFrame:
    """profile_train users with a flag_train row, and their flag."""
    flags = ctx.inputs.flag_train.select(USER, F.col("flag").cast("int").alias("flag"))
    return ctx.inputs.profile_train.select(USER).join(flags, USER)


def last_week_share(ctx: JobContext) -> DataFrame:
    """(usrid, score): p4_share of every user of the log, NULL read as 0 by callers."""
    summary = feat.week_shares(feat.click_summary(ctx.parsed))
    return summary.select(USER, F.col("p4_share").alias("score"))


def stand_in_scores(ctx: JobContext) -> DataFrame:
    """Labelled users with their flag and stand-in score."""
    return labelled_users(ctx).join(last_week_share(ctx), USER, "left").select(
        USER, "flag", F.coalesce("score", F.lit(0.0)).alias("score"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled users in five folds that keep the positive and negative proportions."""
    ctx = JobContext(spark, data_dir)
    return _folds(labelled_users(ctx), "flag", FOLDS, FOLD_SEED).select(USER, "flag", "fold")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled users marked held-out or not, for each holdout fraction."""
    ctx = JobContext(spark, data_dir)
    users = labelled_users(ctx).select(USER)
    parts = [_holdout(users, f, HOLDOUT_SEED).select(F.lit(f).alias("fraction"), USER, "is_holdout")
             for f in HOLDOUT_FRACTIONS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the stand-in score against the label, ties counting half."""
    ctx = JobContext(spark, data_dir)
    return ev.exact_auc(stand_in_scores(ctx), "flag", "score")


def threshold_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positive rates of stand-in score >= 0.5."""
    ctx = JobContext(spark, data_dir)
    return ev.threshold_rates(stand_in_scores(ctx), "flag", "score", 0.5)


def grid_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC summed over 1000 evenly spaced thresholds (ties earn nothing)."""
    ctx = JobContext(spark, data_dir)
    return ev.grid_auc(stand_in_scores(ctx), "flag", "score", 1000)


def score_floor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floored share and exact AUC for 200 low cutoffs of the stand-in score."""
    ctx = JobContext(spark, data_dir)
    return ev.score_floor_sweep(stand_in_scores(ctx), "flag", "score")


def apply_score_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster stand-in scores floored below the first best cutoff of the sweep."""
    ctx = JobContext(spark, data_dir)
    best = ev.best_cutoff(ev.score_floor_sweep(stand_in_scores(ctx), "flag", "score"))
    cutoff = best.first()["cutoff"]
    roster = ctx.inputs.submit_sample.select(USER).join(
        ctx.users.join(last_week_share(ctx), USER).select(USER, "score"), USER, "left")
    score = F.coalesce("score", F.lit(0.0))
    return roster.select(USER, F.when(score < cutoff, F.lit(1e-6)).otherwise(score).alias("rst"),
                         F.lit(float(cutoff)).alias("cutoff"))


def regression_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE and RMSE of predicting each user's last-week clicks by the week before."""
    ctx = JobContext(spark, data_dir)
    weeks = ctx.users.join(feat.click_summary(ctx.parsed), USER, "left").select(
        F.coalesce("p4_count", F.lit(0)).alias("target"), F.coalesce("p3_count", F.lit(0)).alias("prediction"))
    return ev.regression_error(weeks, "target", "prediction")


def select_best_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stand-in fold (usrid mod 5): exact AUC and which fold would be kept."""
    ctx = JobContext(spark, data_dir)
    scored = stand_in_scores(ctx).withColumn("fold", F.pmod(F.col(USER), F.lit(FOLDS)).cast("int"))
    per_fold = ev.exact_auc(scored, "flag", "score", ("fold",))
    rows = scored.groupBy("fold").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    all_folds = spark.range(FOLDS).select(F.col("id").cast("int").alias("fold"))
    metrics = all_folds.join(rows, "fold", "left").join(per_fold.select("fold", "auc"), "fold", "left").select(
        "fold", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "auc")
    return ev.pick_best(metrics, "auc", "fold")
