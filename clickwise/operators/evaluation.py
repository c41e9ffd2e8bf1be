"""Exact and grid metrics of scores against binary labels, as distributed aggregates.

Exact AUC needs, for every distinct score, the number of negatives scored
strictly lower.  Distinct scores are cut into range buckets by approximate
quantiles; a window numbers within each (group, bucket) and a summary of one
row per (group, bucket), broadcast back, carries the counts of earlier
buckets.  No task sees more than one bucket of one group.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.ordering import numbered, range_buckets
from clickwise.sources.tables import USER


def _buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def score_table(df: DataFrame, label: str, score: str, groups: tuple[str, ...] = (),
                buckets: int | None = None) -> DataFrame:
    """(groups, score, pos, neg, neg_below) over distinct scores per group."""
    per = df.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    b = buckets or _buckets(df)
    per = range_buckets(per, score, b)
    inside = Window.partitionBy(*groups, "_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    local = per.withColumn("_below", F.coalesce(F.sum("neg").over(inside), F.lit(0)))
    sizes = per.groupBy(*groups, "_bucket").agg(F.sum("neg").alias("_bneg"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, "_bucket", F.coalesce(F.sum("_bneg").over(before), F.lit(0)).alias("_off"))
    out = local.join(F.broadcast(offsets), [*groups, "_bucket"])
    return out.select(*groups, score, "pos", "neg", (F.col("_off") + F.col("_below")).alias("neg_below"))


def _pairs_won(table: DataFrame) -> Column:
    return F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))


def exact_auc(df: DataFrame, label: str, score: str, groups: tuple[str, ...] = ()) -> DataFrame:
    """(groups, auc, positives, negatives): share of (positive, negative) pairs
    ranked correctly, ties counting one half; NULL when a class is absent."""
    t = score_table(df, label, score, groups)
    agg = t.groupBy(*groups).agg(F.sum(_pairs_won(t)).alias("_u"), F.sum("pos").alias("positives"),
                                 F.sum("neg").alias("negatives"))
    pn = F.col("positives") * F.col("negatives")
    return agg.select(*groups, F.when(pn > 0, F.col("_u") / pn).alias("auc"),
                      F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"))


def threshold_rates(df: DataFrame, label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """True and false positive rates of the rule ``score >= threshold``."""
    hit = F.col(score) >= threshold
    agg = df.agg(F.count_if(hit & (F.col(label) == 1)).alias("tp"), F.count_if(hit & (F.col(label) == 0)).alias("fp"),
                 F.count_if(F.col(label) == 1).alias("positives"), F.count_if(F.col(label) == 0).alias("negatives"))
    return agg.select(
        F.lit(float(threshold)).alias("threshold"), *[F.col(c).cast("bigint") for c in ("tp", "fp", "positives", "negatives")],
        F.try_divide(F.col("tp").cast("double"), F.col("positives")).alias("tpr"),
        F.try_divide(F.col("fp").cast("double"), F.col("negatives")).alias("fpr"))


def _grid_index(score: Column, steps: int) -> Column:
    """Number of grid thresholds k/(steps-1), k = 0..steps-1, that are <= score, minus one."""
    d = steps - 1
    b = F.floor(score * d).cast("bigint")
    b = F.when((b + 1) / F.lit(float(d)) <= score, b + 1).otherwise(b)
    b = F.when(b / F.lit(float(d)) > score, b - 1).otherwise(b)
    return F.least(F.greatest(b, F.lit(-1)), F.lit(d))


def grid_auc(df: DataFrame, label: str, score: str, steps: int = 1000) -> DataFrame:
    """Sum over thresholds t_k = k/(steps-1) of TPR(k) * (FPR(k-1) - FPR(k)), FPR(-1) = 1.

    Rows are counted per grid cell (at most ``steps`` + 1 cells), then the
    rates come from running sums over that small table.
    """
    spark = df.sparkSession
    cells = df.groupBy(_grid_index(F.col(score), steps).alias("k")).agg(
        F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n"))
    grid = spark.range(-1, steps).withColumnRenamed("id", "k").join(cells, "k", "left").fillna(0, ["p", "n"])
    # Rows with index >= k have score >= t_k; the grid has steps + 1 rows.
    at_or_above = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    g = grid.select(
        "k",
        F.try_divide(F.sum("p").over(at_or_above), F.sum("p").over(everything)).alias("tpr"),
        F.try_divide(F.sum("n").over(at_or_above), F.sum("n").over(everything)).alias("fpr"),
    ).filter(F.col("k") >= 0)
    prev = F.lag("fpr", 1, 1.0).over(Window.orderBy("k"))
    return g.withColumn("_area", F.col("tpr") * (prev - F.col("fpr"))).agg(F.sum("_area").alias("grid_auc"))


def score_floor_sweep(df: DataFrame, label: str, score: str, step: float = 1e-4, steps: int = 200,
                      floor: float = 1e-6) -> DataFrame:
    """For cutoff k*step, k < steps: floor scores below the cutoff to ``floor``;
    report the share floored and the exact AUC of the floored scores.

    Flooring ties every floored score together below all others, so only
    pairs inside the floored set change: AUC(k) = (U - U_F(k) + P_F N_F / 2) / (P N),
    where U_F, P_F, N_F are running sums over the few hundred cutoffs.  A
    cutoff not above ``floor`` is evaluated directly.
    """
    spark = df.sparkSession
    t = score_table(df, label, score)
    s = F.col(score)
    kmin = F.floor(s / step).cast("bigint") + 1
    kmin = F.when((kmin - 1) * F.lit(step) > s, kmin - 1).otherwise(kmin)
    kmin = F.when(kmin * F.lit(step) <= s, kmin + 1).otherwise(kmin)
    kmin = F.when(s < 0, F.lit(0)).otherwise(F.greatest(kmin, F.lit(0)))
    # Scores never floored share the extra cell k = steps; totals are sums over all cells.
    per_k = t.groupBy(F.least(kmin, F.lit(steps)).alias("k")).agg(
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"), F.sum(_pairs_won(t)).alias("_u"))
    upto = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    ks = spark.range(steps + 1).withColumnRenamed("id", "k").join(per_k, "k", "left").fillna(0, ["_p", "_n", "_u"])
    run = ks.select(
        "k", *[F.sum(c).over(upto).alias(c) for c in ("_p", "_n", "_u")],
        F.sum("_p").over(everything).alias("P"), F.sum("_n").over(everything).alias("N"),
        F.sum("_u").over(everything).alias("U"),
    ).filter(F.col("k") < steps)
    pn = F.col("P") * F.col("N")
    closed = F.when(pn > 0, (F.col("U") - F.col("_u") + 0.5 * F.col("_p") * F.col("_n")) / pn)
    out = run.select(
        F.col("k").cast("int").alias("k"), (F.col("k") * F.lit(step)).alias("cutoff"),
        ((F.col("_p") + F.col("_n")) / (F.col("P") + F.col("N"))).alias("floored_share"), closed.alias("auc"))
    direct_ks = [k for k in range(steps) if k * step <= floor]
    for k in direct_ks:
        cutoff = k * step
        floored = df.withColumn(score, F.when(F.col(score) < cutoff, F.lit(floor)).otherwise(F.col(score)))
        a = exact_auc(floored, label, score).select(F.lit(k).cast("int").alias("k"), F.col("auc").alias("_direct"))
        out = out.join(F.broadcast(a), "k", "left").withColumn(
            "auc", F.when(F.col("k") == k, F.col("_direct")).otherwise(F.col("auc"))).drop("_direct")
    return out


def best_cutoff(sweep: DataFrame) -> DataFrame:
    """The first (smallest k) cutoff with the largest AUC, as a one-row frame."""
    w = Window.orderBy(F.desc_nulls_last("auc"), "k")
    return sweep.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("k", "cutoff", "auc")


def regression_error(df: DataFrame, target: str, prediction: str) -> DataFrame:
    """Rows, mean squared error and its root."""
    err = (F.col(target) - F.col(prediction)).cast("double")
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg(err * err).alias("mse")).withColumn(
        "rmse", F.sqrt("mse"))


def pick_best(metrics: DataFrame, metric: str, key: str = "fold", larger_is_better: bool = True) -> DataFrame:
    """Adds ``is_best``: true on the single best row, the smallest key among equals; NULL
    metrics lose unless every metric is NULL."""
    order = F.desc_nulls_last(metric) if larger_is_better else F.asc_nulls_last(metric)
    return metrics.withColumn("is_best", F.row_number().over(Window.orderBy(order, key)) == 1)


def lift_by_decile(scored: DataFrame, label: str, score: str, store: Callable[[DataFrame], DataFrame], parts: int = 10) -> DataFrame:
    """Users and positives in ``parts`` equal parts of ``scored``, ranked by score from the highest down.

    Sizes differ by at most 1, larger parts first.  ``store`` writes the ranked rows.
    """
    ranked = numbered(scored.select(USER, label, score), [F.desc(score), F.xxhash64(USER)], store, "_place")
    n = ranked.count()
    size, larger = divmod(n, parts)
    place = F.col("_place")
    # The first ``larger`` parts hold one user more.
    part = F.when(place < larger * (size + 1), F.floor(place / (size + 1))).otherwise(
        larger + F.floor((place - larger * (size + 1)) / max(size, 1)))
    table = ranked.groupBy((part + 1).cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col(label) == 1).alias("positives"),
        F.min(score).alias("min_score"), F.max(score).alias("max_score"))
    everyone = Window.partitionBy()
    positives = F.sum("positives").over(everyone)
    rate = F.col("positives") / F.col("users")
    upto = F.sum("positives").over(Window.orderBy("decile"))
    return table.select(
        "decile", "users", "positives", rate.alias("positive_rate"),
        F.try_divide(rate, positives / F.sum("users").over(everyone)).alias("lift"),
        F.try_divide(upto.cast("double"), positives).alias("captured"), "min_score", "max_score")


def shuffled_auc_losses(rows: DataFrame, blocks: list[tuple[str, int, int]], label: str,
                        score: Callable[[DataFrame], DataFrame], store: Callable[[DataFrame], DataFrame], seed: int = 1729) -> DataFrame:
    """AUC of ``rows`` (usrid, label, features) before and after each feature's values are shuffled among them.

    Rows get places in a random order.  For each of ``blocks`` (name, first entry, length) every row takes the
    entries of the row that stands a random distance further on, all in one join; ``score`` then adds ``score``.
    """
    placed = numbered(rows, [F.xxhash64(USER, F.lit(seed))], store)
    n = placed.count()
    distances = random.Random(seed)
    moves = F.array(*[F.struct(F.lit(name).alias("feature"), F.lit(first).alias("first"), F.lit(length).alias("length"),
                               F.lit(distances.randrange(1, max(n, 2))).cast("long").alias("distance")) for name, first, length in blocks])
    moved = placed.withColumn("_move", F.explode(moves))
    donors = moved.select(F.col("_move.feature").alias("feature"), F.pmod(F.col("position") + F.col("_move.distance"), F.lit(n)).alias("position"),
                          F.slice("features", F.col("_move.first"), F.col("_move.length")).alias("_values"))
    taken = moved.withColumn("feature", F.col("_move.feature")).join(donors, ["feature", "position"])
    after = F.col("_move.first") + F.col("_move.length")
    rest = F.slice("features", after, F.size("features"))
    shuffled = taken.withColumn("features", F.concat(F.slice("features", F.lit(1), F.col("_move.first") - 1), "_values", rest))
    before = exact_auc(score(placed), label, "score").select("auc")
    losses = exact_auc(score(shuffled.select("feature", label, "features")), label, "score", ("feature",))
    # One row.
    losses = losses.select("feature", F.col("auc").alias("shuffled_auc")).join(F.broadcast(before))
    losses = losses.select("feature", "auc", "shuffled_auc", (F.col("auc") - F.col("shuffled_auc")).alias("auc_loss"))
    return losses.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("auc_loss"), "feature")))
