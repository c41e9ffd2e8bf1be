"""Early stopping, staged margins and forecasts on small generated rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.operators import learn
from clickwise.operators.splits import holdout_split

PARAMS = learn.BoostParams(max_depth=3, patience=6)


@pytest.fixture(scope="module")
def noisy(spark):
    """Labels that follow the first of two inputs, one in five of them flipped."""
    rows = spark.range(400).withColumnRenamed("id", "usrid").select(
        "usrid", *[(F.pmod(F.xxhash64("usrid", F.lit(i)), F.lit(1000)) / 1000).alias(f"x{i}") for i in range(3)])
    flag = (F.col("x0") > 0.5) != (F.col("x2") < 0.2)
    rows = rows.select("usrid", F.array("x0", "x1").alias("features"), flag.cast("int").alias("flag"))
    return learn.persisted(holdout_split(learn.with_vectors(rows), 0.3))


def test_best_round_waits_for_patience():
    assert learn.best_round([5, 4, 4, 4, 3], patience=2) == 2
    assert learn.best_round([5, 4, 4, 4, 3], patience=3) == 5


@pytest.mark.parametrize("metric", ["loss", "auc"])
def test_training_stops_by_patience_and_keeps_the_best_round(noisy, metric):
    model, best, losses = learn.fit_boosted(noisy.filter("NOT is_holdout"), noisy.filter("is_holdout"), "flag", PARAMS,
                                            metric=metric)
    assert len(model.treeWeights) == best
    assert best + PARAMS.patience <= len(losses) < PARAMS.max_rounds
    assert losses[best - 1] == min(losses[:best + PARAMS.patience])


@pytest.mark.parametrize("kind", ["classifier", "regressor"])
def test_first_rounds_equal_a_shorter_fit(noisy, kind, tmp_path):
    long, short = (learn._estimator(kind, PARAMS, "flag", n).fit(noisy) for n in (8, 5))
    cut = learn.first_rounds(long, 5)
    cut.save(f"file://{tmp_path}/model")
    for model in (cut, type(cut).load(f"file://{tmp_path}/model")):
        assert model.toDebugString.split("\n", 1)[1] == short.toDebugString.split("\n", 1)[1]
        assert model.treeWeights == short.treeWeights and model.getMaxIter() == 5
        assert model.numFeatures == short.numFeatures and model.featureImportances == short.featureImportances
        assert model.transform(noisy).select("usrid", "prediction").collect() == short.transform(noisy).select("usrid", "prediction").collect()


def test_training_fits_once_for_each_number_of_rounds(noisy, monkeypatch):
    fits, estimator = [], learn._estimator
    monkeypatch.setattr(learn, "_estimator", lambda *args: fits.append(args[-1]) or estimator(*args))
    _, best, losses = learn.fit_boosted(noisy.filter("NOT is_holdout"), noisy.filter("is_holdout"), "flag", PARAMS)
    assert best < len(losses) == fits[-1] and fits == sorted(set(fits))


def test_grown_model_has_the_losses_it_was_stopped_by(noisy):
    held = noisy.filter("is_holdout")
    for kind in ("classifier", "regressor"):
        model, best, losses = learn.fit_boosted(noisy.filter("NOT is_holdout"), held, "flag", PARAMS, kind)
        rows = held.select(F.col("flag").alias("label"), F.col("vec").alias("features"))
        assert learn.validation_losses(model, rows, kind) == pytest.approx(losses[:best], abs=1e-6)


def test_last_staged_margin_is_the_models_own(noisy):
    model = learn._estimator("classifier", PARAMS, "flag", 5).fit(noisy)
    rows = learn.staged_margins(model, noisy).select("usrid", "margins").join(
        model.transform(noisy).select("usrid", learn.vector_to_array("rawPrediction")[1].alias("raw")), "usrid").collect()
    assert all(len(r["margins"]) == 5 and abs(2 * r["margins"][-1] - r["raw"]) < 1e-9
               or abs(r["margins"][-1] - r["raw"]) < 1e-9 for r in rows)


def test_network_gradient_is_the_slope_of_the_loss():
    random = np.random.default_rng(1)
    x, y, weights = random.random((5, 3)), np.array([0, 1, 1, 0, 1]), random.normal(size=3 * 4 + 4 + 4 * 2 + 2)

    def loss(w):
        return -np.log(learn._forward(learn._layers(w, 3, 4), x)[1][np.arange(5), y]).mean()

    slopes = [(loss(weights + step) - loss(weights - step)) / 2e-5 for step in np.eye(len(weights)) * 1e-5]
    assert np.allclose(slopes, learn.mlp_gradient(weights, x, y, 4), atol=1e-7)


def test_network_keeps_the_epoch_with_the_smallest_loss(noisy):
    held = noisy.filter("is_holdout")
    model, best, losses = learn.fit_mlp(noisy.filter("NOT is_holdout").repartition(3), held, "flag", 2, hidden=8, patience=3, rate=0.1)
    assert losses[best - 1] == min(losses) and len(losses) == best + 3
    chance = F.element_at(learn.vector_to_array("probability"), F.col("flag") + 1)
    assert abs(model.transform(held).select(F.avg(-F.log(chance))).first()[0] - losses[best - 1]) < 1e-5
    assert losses[best - 1] < 0.65
