"""Per-user time order without hot tasks.

One user may own a large share of all clicks, so no operator here runs a
window over a user's raw rows.  Clicks are first collapsed into *runs*: one
row per distinct (user, epoch second) with its click count.  Partial
aggregation does that collapse map-side, whatever the skew, and a user has at
most one run per second of the log's span (about 3.2 million for five weeks),
so a window over a user's runs is bounded no matter how large the log grows.

Repeated rows of one second (a run of copies) can be arbitrarily large; they
are handled by count arithmetic or by salting the run into fixed-size slices.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.sources.tables import RANGE, SRC_FILE, SRC_ROW, USER

# Rows of one run that one task handles at most when a run is split.
RUN_SLICE = 1_000_000


def epoch_runs(valid: DataFrame) -> DataFrame:
    """(usrid, epoch, clicks, next_epoch): runs of one user's clicks in one second.

    ``next_epoch`` is the user's next distinct click second, NULL on the last run.
    """
    runs = valid.groupBy(USER, "epoch").agg(F.count(F.lit(1)).alias("clicks"))
    w = Window.partitionBy(USER).orderBy("epoch")
    return runs.withColumn("next_epoch", F.lead("epoch").over(w))


def gap_stats_from_runs(runs: DataFrame) -> DataFrame:
    """Mean, sample deviation, min and max of the gaps between consecutive clicks.

    A run of c clicks contributes c-1 gaps of 0 and, unless it is the user's
    last run, one gap to the next run.  Positive gaps and zero gaps are
    combined as two groups (count, mean, sum of squared deviations), which is
    numerically stable.  Fewer than 2 clicks give NULLs; exactly 2 give a NULL
    deviation.
    """
    gap = F.col("next_epoch") - F.col("epoch")
    agg = runs.groupBy(USER).agg(
        F.count(gap).alias("m"),
        F.sum(F.col("clicks") - 1).alias("z"),
        F.sum(gap).alias("s"),
        F.var_pop(gap).alias("vp"),
        F.min(gap).alias("gmin"),
        F.max(gap).alias("gmax"),
    )
    m, z = F.col("m"), F.col("z")
    n = m + z
    mean_pos = F.col("s") / m
    m2 = F.coalesce(F.col("vp") * m, F.lit(0.0)) + F.when(m > 0, m * z / n * mean_pos * mean_pos).otherwise(0.0)
    has = n > 0
    return agg.select(
        USER,
        F.when(has, F.coalesce(F.col("s"), F.lit(0)) / n).alias("gap_mean"),
        F.when(n > 1, F.sqrt(F.greatest(m2, F.lit(0.0)) / (n - 1))).alias("gap_std"),
        F.when(has, F.when(z > 0, F.lit(0)).otherwise(F.col("gmin"))).cast("bigint").alias("gap_min"),
        F.when(has, F.coalesce(F.col("gmax"), F.lit(0))).cast("bigint").alias("gap_max"),
    )


def click_gaps(runs: DataFrame, slice_rows: int = RUN_SLICE) -> DataFrame:
    """One row per valid click: (usrid, epoch, gap, signed_gap).

    Built from runs alone: each run yields its last click (gap to the next
    run) and c-1 clicks with gap 0.  Runs longer than ``slice_rows`` are cut
    into slices that are spread over tasks before they are expanded, so a run
    of copies never lands in one task.
    """
    gap = (F.col("next_epoch") - F.col("epoch")).alias("gap")
    last = runs.select(USER, "epoch", gap)
    zeros = runs.filter(F.col("clicks") > 1).select(USER, "epoch", (F.col("clicks") - 1).alias("k"))
    small = zeros.filter(F.col("k") <= slice_rows)
    big = (
        zeros.filter(F.col("k") > slice_rows)
        .select(USER, "epoch", "k", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                          F.ceil(F.col("k") / slice_rows) - 1)).alias("piece"))
        .repartition(USER, "epoch", "piece")
        .select(USER, "epoch", F.least(F.lit(slice_rows).cast("bigint"),
                                       F.col("k") - F.col("piece") * slice_rows).alias("k"))
    )
    expanded = small.unionByName(big).select(
        USER, "epoch", F.explode(F.array_repeat(F.lit(0).cast("bigint"), F.col("k").cast("int"))).alias("gap")
    )
    out = last.unionByName(expanded)
    return out.select(USER, "epoch", F.col("gap").cast("bigint").alias("gap"),
                      (-F.col("gap")).cast("bigint").alias("signed_gap"))


def number_clicks(valid: DataFrame) -> DataFrame:
    """Number each user's valid clicks 1..n by epoch: adds ``seq`` and ``n_user``, sorted by user and ``seq``.

    ``valid`` is a log sorted by user and time and cut into ranges of bounded size, which ``RANGE`` numbers.  Clicks
    of one second are ordered by their row identity.  Rows are dealt once, by user and range, and are
    numbered within both.  Only users whose clicks lie in several ranges need the counts of the
    other ranges: two such users at most begin or end in a range, so these counts are few.
    """
    ranges = (valid.agg(F.max(RANGE)).first()[0] or 0) + 1
    user = Window.partitionBy(USER)
    earlier = F.coalesce(F.sum("_n").over(user.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = valid.groupBy(USER, RANGE).agg(F.count(F.lit(1)).alias("_n")).select(
        USER, RANGE, earlier.alias("_earlier"), F.sum("_n").over(user).alias("_all"), F.count(F.lit(1)).over(user).alias("_ranges"))
    part = Window.partitionBy(USER, RANGE)
    within = part.orderBy("epoch", SRC_FILE, SRC_ROW)
    rows = valid.repartitionByRange(ranges, USER, RANGE).withColumn("seq", F.row_number().over(within).cast("bigint")).withColumn(
        "n_user", F.count(F.lit(1)).over(part))
    return rows.join(F.broadcast(cut.filter("_ranges > 1").drop("_ranges")), [USER, RANGE], "left").withColumns({
        "seq": F.col("seq") + F.coalesce("_earlier", F.lit(0)), "n_user": F.coalesce("_all", "n_user")}).drop("_earlier", "_all")


def numbered(df: DataFrame, order: list, store: Callable[[DataFrame], DataFrame], out: str = "position") -> DataFrame:
    """Adds ``out``: each row's place, from 0, in ``order`` over the whole table.

    Rows are sorted over ranges, which may cut through equal values, and written by ``store``, so that
    the places stay what they are if a task runs again.  One count for each range gives its first place.
    """
    ranges = store(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    sizes = ranges.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    # One row for each partition of the table.
    return ranges.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(
        out, F.col("_at") + F.col("_shift")).drop("_part", "_at", "_shift")


def range_buckets(df: DataFrame, order_col: str, buckets: int, out: str = "_bucket") -> DataFrame:
    """Adds ``out``: a bucket number that is monotone in ``order_col``.

    Bounds are approximate quantiles (``buckets - 1`` values reach the driver),
    so buckets hold similar row counts whatever the key distribution.  Ties of
    ``order_col`` always share a bucket.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, 10_000).alias("q")).first()["q"] \
        if buckets > 1 else []
    inner = sorted({float(b) for b in (bounds or []) if b is not None})
    if not inner:
        return df.withColumn(out, F.lit(0))
    splits = [float("-inf"), *inner, float("inf")]
    tmp = "_order_as_double"
    staged = df.withColumn(tmp, F.col(order_col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep").transform(staged)
    return bucketed.drop(tmp).withColumn(out, F.col(out).cast("int"))


def forward_fill(df: DataFrame, order_col: str, cols: list[str], buckets: int | None = None) -> DataFrame:
    """Fill each NULL in ``cols`` with the nearest earlier non-NULL value over the
    whole table ordered by ``order_col``; leading NULLs stay NULL.

    The table is cut into range buckets.  Each bucket fills itself with a
    window; the last non-NULL value of every bucket goes into a summary of one
    row per bucket, which a tiny window turns into each bucket's carry-in and
    a broadcast join (bounded by ``buckets`` rows) applies.
    """
    spark = df.sparkSession
    b = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    bucketed = range_buckets(df, order_col, b)
    upto = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    filled = bucketed.select(
        *[c for c in bucketed.columns if c not in cols],
        *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in cols],
    )
    last_in_bucket = bucketed.groupBy("_bucket").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c) for c in cols]
    )
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_bucket.select(
        "_bucket", *[F.last(c, ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols]
    )
    out = filled.join(F.broadcast(carry), "_bucket", "left")
    return out.select(
        *[c for c in df.columns if c not in cols],
        *[F.coalesce(F.col(c), F.col(f"_carry_{c}")).alias(c) for c in cols],
    ).select(*df.columns)
