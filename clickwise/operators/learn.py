"""Model fitting: boosted trees with patience-based early stopping,
per-fold cross-validation, holdout fits, min-max scaling and a neural network.

Training data stays distributed: feature arrays become ML vectors
(``array_to_vector``, JVM-side), executors fit, and only models
and a few metrics reach the driver.
"""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import SparkContext, StorageLevel, inheritable_thread_target
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clickwise.operators.boosting import Boosting, Fit
from clickwise.operators.evaluation import exact_auc

log = logging.getLogger(__name__)

VEC = "vec"


# Cached training rows per task: MLlib runs several short jobs per tree level, so small tasks cost more than they save.
ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class BoostParams:
    """Boosted-tree settings.

    Training stops after ``patience`` rounds without a gain on the validation rows;
    ``max_rounds`` only ends a fit that keeps gaining for ever.
    """

    max_depth: int = 4
    step: float = 0.3
    subsample: float = 0.9
    feature_subset: str = "0.8"
    max_rounds: int = 40_000
    patience: int = 50
    seed: int = 42
    max_bins: int = 32


CV_CLASSIFIER = BoostParams()
HOLDOUT_CLASSIFIER = BoostParams(max_depth=10, step=0.01, subsample=0.85, feature_subset="0.7", max_rounds=2000,
                                 patience=100, seed=1440)
HOLDOUT_REGRESSOR = BoostParams(max_depth=5, subsample=0.85, feature_subset="0.7", max_rounds=500, seed=1440)
CV_REGRESSOR = BoostParams(max_depth=5, subsample=0.8, feature_subset="0.9", max_rounds=2000)


def with_vectors(df: DataFrame, array_col: str = "features") -> DataFrame:
    """Adds the ML vector column ``vec`` built from an array column."""
    return df.withColumn(VEC, array_to_vector(F.col(array_col)))


def sparse_vector(entries: Column, size: int) -> Column:
    """An ML vector of ``size`` places from ARRAY<STRUCT<place INT, value DOUBLE>>, sorted by place from 0; all others are 0.

    Built-in functions make vectors of whole arrays only, but the JSON reader takes sparse ones.
    """
    parts = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(size).alias("size"),
                     F.transform(entries, lambda e: e["place"]).alias("indices"), F.transform(entries, lambda e: e["value"]).alias("values"))
    return F.from_json(F.to_json(F.struct(parts.alias(VEC))), StructType([StructField(VEC, VectorUDT())]))[VEC]


def best_round(losses: list[float], patience: int) -> int:
    """1-based round with the lowest validation loss, scanning until ``patience``
    rounds pass without a strict improvement."""
    best_i, best = 0, math.inf
    for i, loss in enumerate(losses):
        if loss < best:
            best, best_i = loss, i
        elif i - best_i >= patience:
            break
    return best_i + 1


def _estimator(kind: str, params: BoostParams, label: str, rounds: int):
    common = dict(featuresCol=VEC, labelCol=label, maxIter=rounds, maxDepth=params.max_depth,
                  stepSize=params.step, subsamplingRate=params.subsample,
                  featureSubsetStrategy=params.feature_subset, seed=params.seed, maxBins=params.max_bins)
    if kind == "classifier":
        return GBTClassifier(lossType="logistic", **common)
    return GBTRegressor(lossType="squared", **common)


def fit_boosted(train: DataFrame, valid: DataFrame, label: str, params: BoostParams,
                kind: str = "classifier", metric: str = "loss"):
    """Boost until ``patience`` rounds pass without a gain on the ``valid`` rows, and keep the best round's model.

    Returns (model, best_round, losses) as ``fit_all_boosted`` does."""
    rows = train.withColumn("_held", F.lit(False)).unionByName(valid.withColumn("_held", F.lit(True)))
    return fit_all_boosted(rows, [Fit(label, F.col("_held"))], params, kind, metric)[0]


def fit_all_boosted(rows: DataFrame, fits: list[Fit], params: BoostParams, kind: str = "classifier", metric: str = "loss") -> list[tuple]:
    """Boosted models of several labels or folds of the same rows, which grow together and stop one by one.

    ``metric`` is "loss" (log loss or squared error) or "auc" (classifiers), which is taken for many rounds
    at a time.  Returns (model, best_round, losses) of each fit, where ``losses`` holds one value for each
    round, with AUC negated."""
    boosting = Boosting(rows, fits, params, kind == "classifier")
    losses: list[list[float]] = [[] for _ in fits]

    def model(i: int):
        estimator = _estimator(kind, params, fits[i].label, len(boosting.trees[i]))
        return boosting.model(i, estimator, GBTClassificationModel if kind == "classifier" else GBTRegressionModel)

    def unfinished(found: dict[int, float]) -> list[int]:
        """Fits that need another round, given their losses after the last one."""
        rounds = len(boosting.rounds)
        if rounds and metric == "loss":
            for i, loss in found.items():
                losses[i].append(loss)
        elif rounds and (rounds % math.ceil(params.patience / 2) == 0 or rounds == params.max_rounds):
            for i in found:
                losses[i] = auc_losses(model(i), rows.filter(fits[i].held), fits[i].label)
        return [i for i in found if rounds < params.max_rounds
                and (not losses[i] or best_round(losses[i], params.patience) + params.patience > len(losses[i]))]

    try:
        active = list(range(len(fits)))
        while active:
            active = boosting.grow(active, unfinished)
        best = [best_round(one, params.patience) for one in losses]
        models = fit_together(rows.sparkSession, [partial(model, i) for i in range(len(fits))])
        return [(first_rounds(one, rounds), rounds, loss) for one, rounds, loss in zip(models, best, losses)]
    finally:
        boosting.close()


def first_rounds(model, rounds: int):
    """The boosted model as it was after its first ``rounds`` rounds, without another fit."""
    java, gateway = model._java_obj, SparkContext._gateway
    tree = gateway.jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel
    trees, weights = (gateway.new_array(kind, rounds) for kind in (tree, gateway.jvm.double))
    for i, (t, w) in enumerate(zip(java.trees()[:rounds], model.treeWeights)):
        trees[i], weights[i] = t, w
    sizes = [java.numFeatures()] + ([java.numClasses()] if isinstance(model, GBTClassificationModel) else [])
    ml = gateway.jvm.org.apache.spark.ml
    made = ml.classification.GBTClassificationModel if len(sizes) > 1 else ml.regression.GBTRegressionModel
    kept = made(java.uid(), trees, weights, *sizes)
    return model._copyValues(type(model)(kept), {model.maxIter: rounds})


def fit_together(spark: SparkSession, tasks: list[Callable]) -> list:
    """Results of independent functions, whose jobs run at the same time and share the cluster's cores."""
    with ThreadPool(min(len(tasks), 8)) as pool:
        return pool.map(lambda task: task(), [inheritable_thread_target(spark)(task) for task in tasks])


def validation_losses(model, valid: DataFrame, kind: str) -> list[float]:
    """Validation loss after every round (log loss, or squared error for regressors)."""
    if kind == "classifier":
        return list(model.evaluateEachIteration(valid))
    return list(model.evaluateEachIteration(valid, "squared"))


def staged_margins(model, df: DataFrame, out: str = "margins") -> DataFrame:
    """Adds ``out``: the boosted model's margin after each of its rounds."""
    trees = re.split(r"Tree \d+ \(weight", model.toDebugString)[1:]
    # Leaves are numbered from left to right, which is the order they are printed in.
    steps = [weight * np.array([float(v) for v in re.findall(r"Predict: (\S+)", tree)])
             for weight, tree in zip(model.treeWeights, trees)]

    @F.pandas_udf("array<double>")
    def margins(leaves: pd.Series) -> pd.Series:
        if leaves.empty:
            return leaves
        at = np.stack(leaves).astype(int)
        return pd.Series(list(np.cumsum([step[at[:, i]] for i, step in enumerate(steps)], axis=0).T))

    leaves = model.transform(df, {model.leafCol: "_leaves"})
    return leaves.withColumn(out, margins(vector_to_array("_leaves"))).drop(
        "_leaves", "rawPrediction", "probability", "prediction")


def auc_losses(model, valid: DataFrame, label: str) -> list[float]:
    """Exact validation AUC after every round, negated; infinite where a class is absent."""
    staged = staged_margins(model, valid.select(label, VEC)).select(label, F.posexplode("margins").alias("round", "score"))
    by_round = {r["round"]: r["auc"] for r in exact_auc(staged, label, "score", ("round",)).collect()}
    return [math.inf if by_round.get(i) is None else -by_round[i] for i in range(len(model.treeWeights))]


def positive_probability(model, df: DataFrame, out: str = "score") -> DataFrame:
    """Adds ``out``: the model's probability of class 1."""
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array("probability")[1]).drop(
        "rawPrediction", "probability", "prediction")


def predicted_value(model, df: DataFrame, out: str = "score") -> DataFrame:
    scored = model.transform(df)
    return scored.withColumnRenamed("prediction", out)


def persisted(df: DataFrame) -> DataFrame:
    """``df`` cached in as many partitions as its rows need."""
    rows = df.persist(StorageLevel.MEMORY_AND_DISK)
    packed = rows.coalesce(math.ceil(rows.count() / ROWS_PER_TASK) or 1).persist(StorageLevel.MEMORY_AND_DISK)
    packed.count()
    rows.unpersist()
    return packed


# --- min-max scaling ---------------------------------------------------------

def minmax_ranges(df: DataFrame, array_col: str = "features") -> tuple[list[float], list[float]]:
    """Per-position minimum and maximum of an array column (a tree aggregate)."""
    stats = with_vectors(df, array_col).select(Summarizer.metrics("min", "max").summary(F.col(VEC)).alias("s"))
    row = stats.first()["s"]
    return [float(x) for x in row["min"]], [float(x) for x in row["max"]]


def minmax_apply(df: DataFrame, mins: list[float], maxs: list[float], array_col: str = "features",
                 out: str = "scaled") -> DataFrame:
    """(x - min) / (max - min) per position, 0 where max == min."""
    lo = F.lit(mins).cast("array<double>")
    span = F.lit([mx - mn for mn, mx in zip(mins, maxs)]).cast("array<double>")
    scaled = F.transform(F.col(array_col), lambda x, i: F.when(span[i] == 0, F.lit(0.0)).otherwise(
        (x - lo[i]) / span[i]))
    return df.withColumn(out, scaled)


# --- neural network ------------------------------------------------------------

# Rows of one step of gradient descent.
BATCH_ROWS = 128


def _batches(rows: Iterator[Row]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(inputs, labels) of ``BATCH_ROWS`` rows each, from rows of a vector and a label."""
    while batch := list(islice(rows, BATCH_ROWS)):
        yield np.array([r[0].toArray() for r in batch], dtype="float32"), np.array([r[1] for r in batch], dtype=int)


def _layers(weights: np.ndarray, inputs: int, hidden: int) -> list[np.ndarray]:
    """Views of the weights and biases of both layers, in the order that MLlib's network keeps them."""
    w1, b1, w2, b2 = np.split(weights, np.cumsum([inputs * hidden, hidden, hidden * 2]))
    return [w1.reshape(inputs, hidden), b1, w2.reshape(hidden, 2), b2]


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Outputs of the hidden units (sigmoid) and probabilities of both classes (softmax)."""
    w1, b1, w2, b2 = layers
    units = 1 / (1 + np.exp(-np.clip(x @ w1 + b1, -30, 30)))
    out = units @ w2 + b2
    odds = np.exp(out - out.max(axis=1, keepdims=True))
    return units, odds / odds.sum(axis=1, keepdims=True)


def mlp_gradient(weights: np.ndarray, x: np.ndarray, y: np.ndarray, hidden: int) -> np.ndarray:
    """Gradient of the mean log loss of a batch."""
    layers = _layers(weights, x.shape[1], hidden)
    units, error = _forward(layers, x)
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    back = error @ layers[2].T * units * (1 - units)
    return np.concatenate([(x.T @ back).ravel(), back.sum(axis=0), (units.T @ error).ravel(), error.sum(axis=0)])


def fit_mlp(train: DataFrame, valid: DataFrame, label: str, inputs: int, hidden: int = 512,
            max_epochs: int = 2000, patience: int = 5, seed: int = 1729, rate: float = 0.001):
    """One hidden layer (sigmoid) and a two-class softmax output, trained by mini-batches.

    In each epoch every task takes Adam steps over its own rows, from the same weights; their mean, weighted by rows,
    starts the next epoch.  So an epoch is one pass over the rows, whatever their number, and only weights travel.
    Training stops after ``patience`` epochs without lower validation log loss.
    Returns (best model, epochs kept, validation losses)."""
    context = train.sparkSession.sparkContext
    packed, held = (df.select(VEC, label).rdd.mapPartitions(_batches).persist(StorageLevel.MEMORY_AND_DISK) for df in (train, valid))

    def descend(start: np.ndarray, batches: Iterator) -> Iterator[tuple[np.ndarray, int]]:
        weights, mean, square, rows = start.copy(), np.zeros_like(start), np.zeros_like(start), 0
        for step, (x, y) in enumerate(batches, start=1):
            slope = mlp_gradient(weights, x, y, hidden)
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
            rows += len(y)
        if rows:
            yield weights * rows, rows

    def loss(weights: np.ndarray, batch: tuple[np.ndarray, np.ndarray]) -> tuple[float, int]:
        x, y = batch
        chance = _forward(_layers(weights, inputs, hidden), x)[1][np.arange(len(y)), y]
        return float(-np.log(np.maximum(chance, 1e-12)).sum()), len(y)

    def added(a: tuple, b: tuple) -> tuple:
        return a[0] + b[0], a[1] + b[1]

    random = np.random.default_rng(seed)
    limits = np.repeat([math.sqrt(6 / (inputs + hidden)), 0, math.sqrt(6 / (hidden + 2)), 0], [inputs * hidden, hidden, hidden * 2, 2])
    weights = (random.uniform(-1, 1, len(limits)) * limits).astype("float32")
    best, best_loss, best_epoch, losses = weights, math.inf, 0, []
    try:
        for epoch in range(1, max_epochs + 1):
            shared = context.broadcast(weights)
            total, rows = packed.mapPartitions(lambda batches, at=shared: descend(at.value, batches)).treeReduce(added)
            shared.unpersist()
            weights = (total / rows).astype("float32")
            shared = context.broadcast(weights)
            total, rows = held.map(lambda batch, at=shared: loss(at.value, batch)).treeReduce(added)
            shared.unpersist()
            losses.append(total / rows)
            if losses[-1] < best_loss:
                best, best_loss, best_epoch = weights, losses[-1], epoch
            elif epoch - best_epoch >= patience:
                break
    finally:
        packed.unpersist()
        held.unpersist()
    # No iteration: the estimator only wraps the weights in its model.
    wrap = MultilayerPerceptronClassifier(featuresCol=VEC, labelCol=label, layers=[inputs, hidden, 2], maxIter=0,
                                          initialWeights=Vectors.dense(best.astype(float)))
    return wrap.fit(train.limit(1)), best_epoch, losses
