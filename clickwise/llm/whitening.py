"""Whitening of vectors by their covariance, which is found from variances alone.

Components become integers (``SCALE`` steps a unit).  The covariance of two dimensions is half of
what the variance of their sum exceeds the sum of their variances.  So the
job adds up squares of centred integers, for every dimension and for every sum of two, and
all sums are exact; only the finished covariances become floating-point numbers.

What reaches Spark's driver is the matrix of dimensions, whatever the number of vectors.

Defined results: vectors that are null or hold null or non-finite numbers take no part, nor do those of
another length than the most common one; repeated rows count each time; directions without
variance have no component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.common import read_table

SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 32
# Vectors whose squares are added up at once.
CHUNK = 1024
LONG_MAX = 2**63 - 1
HUGE = 2.0**50


@dataclass(frozen=True)
class Whitening:
    """Mean and leading eigenvectors of ``n`` vectors of integers; ``components`` has one row for each."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def finite(vector: Column) -> Column:
    """True for a vector whose numbers are all there and finite; those from ``HUGE`` on, too large to count in steps, aren't."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < HUGE))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` (vec_id, embedding) as (vec_id, x), in whole steps."""
    # Spark may work out the steps of vectors that the filter removes.
    steps = F.transform("embedding", lambda c: F.try_add(F.floor(c.cast("double") * SCALE), F.lit(SHIFT)))
    return vectors.filter(finite(F.col("embedding"))).select("vec_id", steps.alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _squares(centre: np.ndarray):
    """Sums of squares of each centred dimension (i, i) and of each sum of two dimensions (i, j)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        d = len(centre)
        total, exact = np.zeros((d, d), np.int64), np.zeros((d, d), object)
        held = 0
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                y = _matrix(batch.slice(start, CHUNK)) - centre
                most = 4 * int(np.abs(y).max()) ** 2 * len(y)
                if held + most > LONG_MAX:
                    exact, total, held = exact + total, np.zeros((d, d), np.int64), 0
                if most > LONG_MAX:
                    y = y.astype(object)
                for i in range(d):
                    both = y[:, i:] + y[:, i : i + 1]
                    both[:, 0] = y[:, i]
                    part = (both * both).sum(0)
                    if most > LONG_MAX:
                        exact[i, i:] += part
                    else:
                        total[i, i:] += part
                held += most if most <= LONG_MAX else 0
        i, j = np.triu_indices(d)
        sums = pa.array([Decimal(int(s)) for s in (exact + total)[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], names=["i", "j", "squares"])

    return run


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``vectors`` (vec_id, x); None if there are none."""
    common = vectors.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if not common:
        return None
    d, n = common
    vectors = vectors.filter(F.size("x") == d)
    entries = vectors.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum(F.col("v").cast("decimal(20,0)")).alias("s"))
    sums = [int(r["s"]) for r in entries.orderBy("i").collect()]
    # Whole means leave a remainder, which the variances take into account exactly.
    centre = [s // n for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre)]
    partial = vectors.select("x").mapInArrow(_squares(np.array(centre, np.int64)), "i int, j int, squares decimal(38,0)")
    squares = {(r["i"], r["j"]): int(r["s"]) for r in partial.groupBy("i", "j").agg(F.sum("squares").alias("s")).collect()}
    # n * n times the variance of a dimension, or of the sum of two.
    alone = [n * squares[i, i] - rest[i] ** 2 for i in range(d)]
    covariance = np.empty((d, d))
    for i in range(d):
        covariance[i, i] = alone[i] / n**2
        for j in range(i + 1, d):
            together = n * squares[i, j] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (together - alone[i] - alone[j]) / (2 * n**2)
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    order = order[values[order] > max(values.max(), 0) * d * np.finfo(float).eps]
    return Whitening(n, sums, directions[:, order].T.copy(), values[order], float(np.trace(covariance)))


def _deviations(whole: np.ndarray, rest: np.ndarray, n: int) -> list[int | None]:
    """Exact sums of squares of n * x - S for each row; None beyond 64 bits."""
    most = int(np.abs(whole).max(initial=0) + 1) * n
    away = whole * n - rest if most**2 * len(rest) <= LONG_MAX else whole.astype(object) * n - rest.astype(object)
    return [int(v) if v <= LONG_MAX else None for v in (away * away).sum(1)]


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` (vec_id, x) of the model's length as (vec_id, deviation, whitened)."""
    n = model.n
    centre = np.array([s // n for s in model.sums], np.int64)
    rest = np.array([s - n * int(c) for s, c in zip(model.sums, centre)], np.int64)
    turn = (model.components / np.sqrt(model.eigenvalues)[:, None]).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = _matrix(batch) - centre
            white = (whole - rest / n) @ turn
            offsets = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(_deviations(whole, rest, n), pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(white.ravel()))], names=["vec_id", "deviation", "whitened"])

    of_length = vectors.filter(F.size("x") == len(model.sums))
    return of_length.mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            white = batch["whitened"].flatten().to_numpy().reshape(batch.num_rows, -1)
            white = np.column_stack([np.ones(len(white)), white])
            total = white.T @ white + (0 if total is None else total)
    if total is not None:
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], names=["i", "j", "s"])


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of ``whitened`` is from the identity at most, measured on all rows."""
    sums = whitened.select("whitened").mapInArrow(_products, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s"))
    s = {(r["i"], r["j"]): r["s"] for r in sums.collect()}
    if not s:
        return 0.0
    n = s[0, 0]
    return max((abs(v / n - s[0, i] * s[0, j] / n**2 - (i == j)) for (i, j), v in s.items() if i), default=0.0)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's leading whitened components, one row for each."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"))
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(vectors)
    if model is None:
        return spark.createDataFrame([], columns)
    white = whiten(vectors, model)
    error = identity_error(white)
    rows = white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.lit([float(e) / model.trace for e in model.eigenvalues]).cast("array<double>")
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                       "whitened", explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))
