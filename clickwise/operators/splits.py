"""Reproducible train/validation splits keyed on a seeded hash of the user id.

Assignments depend only on (seed, usrid), never on partitioning or row order,
so a recomputed task or a reordered input gives the same split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.sources.tables import USER

HASH_BITS = 64


def seeded_key(seed: int, key: str = USER):
    """A 64-bit hash of (seed, key): a random but reproducible order of users."""
    return F.xxhash64(F.lit(seed), F.col(key))


def unit_interval(seed: int, key: str = USER):
    """A reproducible pseudo-uniform number in [0, 1) per key."""
    h = F.xxhash64(F.lit(seed), F.lit("unit"), F.col(key))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def holdout_split(df: DataFrame, fraction: float, seed: int = 1729, key: str = USER) -> DataFrame:
    """Adds ``is_holdout``: true for about ``fraction`` of the keys, unstratified."""
    return df.withColumn("is_holdout", unit_interval(seed, key) < F.lit(fraction))


def stratified_folds(df: DataFrame, label: str, k: int = 5, seed: int = 42, key: str = USER,
                     bucket_bits: int | None = None) -> DataFrame:
    """Adds ``fold`` in 0..k-1 so that, within each label value, fold sizes differ by at most 1.

    Rows are ordered within their label by a seeded hash.  The top bits of
    that hash cut each label into buckets whose order follows the hash, so a
    window per (label, bucket) numbers rows locally; bucket sizes go into a
    summary of at most (labels x buckets) rows whose running sums, broadcast
    back, turn local numbers into positions.  fold = position mod k.  No
    task ever holds a whole label.
    """
    spark = df.sparkSession
    if bucket_bits is None:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        bucket_bits = max(1, min(16, (parts * 2 - 1).bit_length()))
    h = seeded_key(seed, key)
    staged = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), HASH_BITS - bucket_bits))
    local = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", key))
    sizes = staged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(label, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = staged.withColumn("_local", local).join(F.broadcast(offsets), [label, "_b"])
    position = F.col("_off") + F.col("_local") - 1
    return numbered.withColumn("fold", F.pmod(position, F.lit(k)).cast("int")).drop("_h", "_b", "_local", "_off")
