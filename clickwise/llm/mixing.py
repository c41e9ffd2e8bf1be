"""Mix documents to target domain weights through soft domain membership.

1. A multinomial regression over words, fitted on labelled documents, gives each document
   the probabilities of its domains.
2. Projected-gradient least squares finds one nonnegative rate per document
   whose expected domain totals, in words, match the targets.  The total grows where
   the clean text would otherwise exceed its share, so that none of it has to go.
3. A document appears ``copies`` times: its rate, rounded up or down by a hash
   of its id so that the expected number is the rate.

Everything is column expressions; between steps only totals per domain and the
classifier reach the driver.  Each gradient step reads the written
table of probabilities once; rates follow from the list of steps, so none is stored.

Defined results: a null text has no words and keeps rate 1; without any
labelled document all domains are equally likely; repeated rows share
one rate; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.common import read_table, stored, words_of

DOMAINS = ("clean", "junk", "toxic")
TARGETS = {"clean": 0.95, "junk": 0.03, "toxic": 0.02}
# Labelled documents that the classifier learns from, picked by a hash of their id.
TRAIN_DOCS = 20_000
# The classifier sees which of the most frequent words a document has.
VOCABULARY = 4_096
STEPS = 25


def domain_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, domain): one domain per labelled document; any toxic label makes it toxic."""
    rows = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("quality").alias("quality"))
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean").when(F.col("quality") == 0, "junk")
    return rows.select("doc_id", domain.alias("domain")).filter("doc_id is not null and domain is not null")


def fit_domains(docs: DataFrame, domains: DataFrame, train_docs: int = TRAIN_DOCS) -> PipelineModel | None:
    """A multinomial regression over words, from about ``train_docs`` documents at most; None without labels."""
    share = train_docs / max(train_docs, domains.count())
    chosen = domains.filter(F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_000)) < int(share * 1_000_000))
    train = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    place = F.array_position(F.lit(list(DOMAINS)), F.col("domain")) - 1
    train = stored(train.select("text", place.cast("double").alias("label")), "domain-training")
    train = train.select(words_of(F.coalesce("text", F.lit(""))).alias("words"), "label")
    # Each domain counts once more, so that one without labels keeps a column.
    train = train.unionByName(docs.sparkSession.createDataFrame([([], float(k)) for k in range(len(DOMAINS))], train.schema))
    stages = [CountVectorizer(inputCol="words", outputCol="features", vocabSize=VOCABULARY, minDF=2, binary=True),
              LogisticRegression(family="multinomial", regParam=0.002, maxIter=60)]
    return Pipeline(stages=stages).fit(train) if train.filter(F.size("words") > 0).limit(1).count() else None


def with_posteriors(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, n_words, p): ``p`` holds the probability of each domain."""
    words = docs.select("doc_id", words_of(F.coalesce("text", F.lit(""))).alias("words"))
    if model is None:
        shares = F.lit([1.0 / len(DOMAINS)] * len(DOMAINS))
        return words.select("doc_id", F.size("words").cast("long").alias("n_words"), shares.alias("p"))
    return model.transform(words).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), vector_to_array("probability").alias("p"))


def _rate(steps: list[np.ndarray]) -> Column:
    """The rate after ``steps``: each moves against a document's expected excess and stops at 0."""
    rate = F.lit(1.0)
    if steps:
        flat = F.split(F.lit(";".join(",".join(repr(float(x)) for x in s) for s in steps)), ";")
        moves = F.transform(flat, lambda s: F.split(s, ",").cast("array<double>"))
        rate = F.aggregate(moves, rate, lambda r, m: F.greatest(
            F.lit(0.0), r - sum((F.get("p", F.lit(k)) * F.get(m, F.lit(k)) for k in range(len(DOMAINS))), F.lit(0.0))))
    return F.when(F.col("n_words") == 0, F.lit(1.0)).otherwise(rate)


def solve_rates(posteriors: DataFrame, targets: dict[str, float] = TARGETS, steps: int = STEPS) -> Column:
    """The rate column over ``posteriors`` (n_words, p) whose domain totals match ``targets``."""
    n = len(DOMAINS)
    p = [F.get("p", F.lit(k)) for k in range(n)]
    # Documents at rate 0 can't give more, so the step's scale leaves them out.
    sums = [F.sum(F.col("n_words") * x * F.col("rate")) for x in p]
    sums += [F.sum(F.when(F.col("rate") > 0, F.col("n_words") * a * b)) for a in p for b in p]
    taken: list[np.ndarray] = []
    target = None
    for _ in range(steps):
        row = posteriors.select("n_words", "p", _rate(taken).alias("rate")).agg(*sums).first()
        found = np.array([x or 0.0 for x in row])
        got, gram = found[:n], found[n:].reshape(n, n)
        if target is None:
            shares = np.array([targets[d] for d in DOMAINS]) / sum(targets.values())
            clean = DOMAINS.index("clean")
            target = shares * max(got.sum(), got[clean] / shares[clean] if shares[clean] else 0.0)
        if np.abs(got - target).max() <= 1e-4 * target.sum():
            break
        taken.append(np.linalg.pinv(gram, rcond=1e-3) @ (got - target))
    return _rate(taken)


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """(doc_id, n_words, p, rate, copies) for each row of ``docs``."""
    model = fit_domains(docs, domain_labels(labels))
    posteriors = stored(with_posteriors(docs.select("doc_id", "text"), model), "posteriors")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rated = posteriors.withColumn("rate", solve_rates(posteriors, targets))
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain probabilities, rate and number of copies of every document."""
    rates = mixing_rates(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    shares = [F.get("p", F.lit(k)).alias(f"p_{d}") for k, d in enumerate(DOMAINS)]
    return rates.select("doc_id", "n_words", *shares, "rate", "copies")


def to_target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents, each as often as its rate asks for."""
    rates = mixing_rates(docs, read_table(spark, data_dir, "labels")).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    packed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("_id"))
    joined = packed.join(rates, F.col("_id").eqNullSafe(F.col("doc_id"))).filter("_copies > 0")
    return joined.select("doc", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("doc.*")
