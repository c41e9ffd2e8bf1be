"""Operators on vectors against plain versions written out here."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.llm import top_k, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, row string, x string"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors with ties, copies, a hot value, nulls and numbers that aren't finite."""
    pick = random.Random(3)
    rows = [[pick.choice([-0.5, -0.25, 0.1, 0.3, 0.75]) for _ in range(6)] for _ in range(90)]
    rows += rows[:10] + [[0.5] * 6] * 40
    rows += [None, [0.1, None] + [0.2] * 4, [math.nan] * 6, [math.inf] + [0.0] * 5, [0.0] * 6, [3000.0] + [0.0] * 5]
    pick.shuffle(rows)
    return [(i * 2, v, None, "own", "own") for i, v in enumerate(rows)]


def _finite(v):
    return v is not None and all(c is not None and math.isfinite(c) for c in v)


def _doubles(v):
    return [float(np.float32(c)) for c in v]


@pytest.mark.parametrize("k", [5, 1000])
def test_top_matches_equal_a_full_sort(spark, vectors, k, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK", 50)
    whole = {i: [math.floor(256 * c) for c in _doubles(v)] for i, v, *_ in vectors if _finite(v)}
    want = set()
    for q in whole:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], x)), i) for i, x in whole.items() if i != q)
            want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    rows = top_k.whole_vectors(spark.createDataFrame(vectors, SCHEMA).repartition(3))
    got = [tuple(r) for r in top_k.top_k(rows, F.col("vec_id") % 10 == 0, k).collect()]
    assert len(got) == len(want) and set(got) == want


def test_few_or_uneven_vectors_have_defined_matches(spark):
    def found(rows):
        rows = top_k.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
        return sorted(tuple(r) for r in top_k.top_k(rows, F.lit(True)).collect())

    assert found([]) == found([(1, [1.0])]) == found([(1, [1.0]), (2, None)]) == []
    assert found([(1, [1.0, 1.0]), (2, [1.0])]) == [(1, 1, 2, 65536), (2, 1, 1, 65536)]
    assert found([(1, [1.0]), (1, [2.0])]) == [(1, 1, 1, 131072), (1, 1, 1, 131072)]


def _whitened(spark, rows, schema=SCHEMA):
    data = whitening.integer_vectors(spark.createDataFrame(rows, schema).repartition(3))
    model = whitening.fit(data)
    return model, model and {r["vec_id"]: r for r in whitening.whiten(data, model).collect()}, data


def test_whitening_matches_exact_covariances(spark, vectors):
    x = {i: [math.floor(64 * c) + 1_000_000 for c in _doubles(v)] for i, v, *_ in vectors if _finite(v)}
    n, d = len(x), 6
    sums = [sum(v[j] for v in x.values()) for j in range(d)]
    away = {i: [n * c - s for c, s in zip(v, sums)] for i, v in x.items()}
    v = np.array([[float(Fraction(sum(a[i] * a[j] for a in away.values()), n**3)) for j in range(d)] for i in range(d)])
    model, got, data = _whitened(spark, vectors)
    assert (model.n, model.sums) == (n, sums)
    assert {i: r["deviation"] for i, r in got.items()} == {i: sum(c * c for c in a) for i, a in away.items()}
    assert np.allclose(model.components @ v, model.eigenvalues[:, None] * model.components, atol=1e-9 * np.trace(v))
    assert list(model.eigenvalues) == sorted(model.eigenvalues, reverse=True)
    for i, a in away.items():
        want = model.components @ (np.array(a, float) / n) / np.sqrt(model.eigenvalues)
        assert np.allclose(got[i]["whitened"], want, atol=1e-9)
    assert whitening.identity_error(whitening.whiten(data, model)) < 1e-9


def test_large_components_are_summed_exactly(spark, monkeypatch):
    big = [(i, [float(i % 7) * 2.0**24, float(i * i % 5) * 2.0**25, float(i % 3) * 2.0**23]) for i in range(50)]
    monkeypatch.setattr(whitening, "LONG_MAX", 2**60)
    model, got, _ = _whitened(spark, big, "vec_id long, embedding array<double>")
    values = np.array([[64 * c for c in v] for _, v in big])
    assert np.allclose(sorted(model.eigenvalues), np.linalg.eigvalsh(np.cov(values.T, bias=True)), rtol=1e-6)
    assert all(r["deviation"] is None for r in got.values())


def test_whitening_leaves_out_what_has_no_variance(spark):
    schema = "vec_id long, embedding array<double>"
    rows = [(i, [float(i), 2.0 * i, 5.0]) for i in range(9)] + [(20, [1.0]), (21, []), (22, None)]
    model, got, _ = _whitened(spark, rows, schema)
    assert len(model.components) == 1 and sorted(got) == list(range(9))
    assert _whitened(spark, [(1, None)], schema)[0] is None
    model, got, data = _whitened(spark, [(1, [1.0, 2.0]), (1, [1.0, 2.0])], schema)
    assert len(model.components) == 0 and got[1]["deviation"] == 0
    assert whitening.identity_error(whitening.whiten(data, model)) == 0
