"""Model jobs on the smallest data folder, with few boosting rounds."""

import pytest

from clickwise.operators import learn
from clickwise.plans.feature_table import assemble, with_arrays

FEW = learn.BoostParams(max_depth=2, max_rounds=3, patience=2)


def test_sparse_and_dense_vectors_give_the_same_scores(spark, data_dir):
    matrix = assemble(spark, data_dir, reuse=True)[0].filter("flag >= 0").coalesce(1).sortWithinPartitions("usrid").persist()
    scores = []
    for rows in (matrix, learn.with_vectors(with_arrays(matrix))):
        model = learn._estimator("classifier", FEW, "flag", 3).fit(rows)
        scores.append({r["usrid"]: r["score"] for r in learn.positive_probability(model, rows).collect()})
    matrix.unpersist()
    assert scores[0] == scores[1] and len(set(scores[0].values())) > 1
