"""Exact metrics against pairwise brute force."""

import random

from pyspark.sql import functions as F

from clickwise.operators import evaluation as ev
from clickwise.operators.evaluation import exact_auc, regression_error
from clickwise.operators.splits import holdout_split, stratified_folds


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return won / (len(pos) * len(neg))


def test_exact_auc_counts_ties_half(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 1), round(rng.random(), 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "flag INT, score DOUBLE")
    got = exact_auc(df, "flag", "score").first()["auc"]
    assert abs(got - _brute_auc(rows)) < 1e-12


def test_regression_error(spark):
    rows = [(1.0, 2.0), (3.0, 3.0), (0.0, -2.0)]
    got = regression_error(spark.createDataFrame(rows, "y DOUBLE, p DOUBLE"), "y", "p").first()
    assert abs(got["mse"] - 5.0 / 3.0) < 1e-12


def test_folds_keep_label_shares_and_are_reproducible(spark):
    rows = [(i, 1 if i % 4 == 0 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "usrid BIGINT, flag INT")
    a = stratified_folds(df, "flag", 5, 42).toPandas().sort_values("usrid")
    b = stratified_folds(df, "flag", 5, 42).toPandas().sort_values("usrid")
    assert list(a["fold"]) == list(b["fold"])
    assert set(a["fold"]) == set(range(5))
    for _, part in a.groupby("fold"):
        assert len(part) in (199, 200, 201)
        assert abs(part["flag"].sum() - 50) <= 1


def test_holdout_split_is_reproducible(spark):
    df = spark.createDataFrame([(i,) for i in range(2000)], "usrid BIGINT")
    a = holdout_split(df, 0.1, 1729).filter("is_holdout").count()
    b = holdout_split(df, 0.1, 1729).filter("is_holdout").count()
    assert a == b and 120 < a < 280


def test_deciles_share_tied_users_evenly(spark):
    rows = [(i, int(i % 7 == 0), 0.5 if i < 60 else i / 100) for i in range(97)]
    df = spark.createDataFrame(rows, "usrid long, flag int, score double").repartition(4)
    got = ev.lift_by_decile(df, "flag", "score", lambda x: x.checkpoint()).orderBy("decile").collect()
    assert [r["users"] for r in got] == [10] * 7 + [9] * 3
    assert sum(r["positives"] for r in got) == sum(f for _, f, _ in rows) and abs(got[-1]["captured"] - 1) < 1e-12
    assert all(a["min_score"] >= b["max_score"] and a["captured"] <= b["captured"] for a, b in zip(got, got[1:]))
    # The first three deciles hold the users from 96 down to 67.
    assert [r["positives"] for r in got[:3]] == [sum(i % 7 == 0 for i in range(hi - 9, hi + 1)) for hi in (96, 86, 76)]
    assert abs(got[0]["lift"] - got[0]["positive_rate"] * 97 / 14) < 1e-12
    nobody = ev.lift_by_decile(df.withColumn("flag", F.lit(0)), "flag", "score", lambda x: x.checkpoint()).collect()
    assert {(r["lift"], r["captured"]) for r in nobody} == {(None, None)}


def test_only_features_that_the_score_reads_lose_by_shuffling(spark):
    rows = [(i, i % 2, [float(i % 2), 7.0, float(i), 1.0, 2.0]) for i in range(80)]
    df = spark.createDataFrame(rows, "usrid long, flag int, features array<double>").repartition(3)
    blocks = [("told", 1, 1), ("constant", 2, 1), ("unread", 3, 1), ("categories", 4, 2), ("none", 6, 0)]
    got = {r["feature"]: r for r in ev.shuffled_auc_losses(
        df, blocks, "flag", lambda x: x.withColumn("score", F.col("features")[0] + F.size("features")), lambda x: x.checkpoint()).collect()}
    assert {n: r["auc_loss"] for n, r in got.items() if n != "told"} == {"constant": 0, "unread": 0, "categories": 0, "none": 0}
    assert got["told"]["auc"] == 1 and 0.2 < got["told"]["auc_loss"] < 0.8
    assert [got[n]["rank"] for n in ("told", "categories", "constant", "none", "unread")] == [1, 2, 3, 4, 5]
