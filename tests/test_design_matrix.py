"""Design-matrix vectors next to a plain reading of the feature table."""

from pyspark.sql import functions as F

from clickwise.operators import learn
from clickwise.plans.feature_table import BEHAVIOUR, TAIL, assemble_design_matrix, build_features
from clickwise.plans.reports import category_vocabulary


def plain_vector(row, attributes, categories):
    clicks = row["category_counts"] or {}
    return [float(v or 0) for v in (*(row[c] for c in attributes + BEHAVIOUR), *(clicks.get(c, 0) for c in categories), *(row[c] for c in TAIL))]


def test_every_vector_equals_the_feature_table(spark, data_dir):
    got = {r["usrid"]: (r["flag"], r["features"]) for r in assemble_design_matrix(spark, data_dir).collect()}
    rows = [r for r in build_features(spark, data_dir, reuse=True).collect() if r["flag"] is not None]
    attributes = [f"attr_{i:02}" for i in range(1, 25)]
    # Categories that only users without a profile clicked have their places too.
    categories = sorted(r["category"] for r in category_vocabulary(spark, data_dir).collect())
    assert got == {r["usrid"]: (r["flag"], plain_vector(r, attributes, categories)) for r in rows}


def test_sparse_vectors_keep_every_digit(spark):
    frame = spark.range(1).select(learn.sparse_vector(F.expr(
        "array(named_struct('place', 1, 'value', 1D / 3), named_struct('place', 4, 'value', 1.52e9D + 0.1D))"), 6).alias("vec"))
    assert frame.first()["vec"].toArray().tolist() == [0, 1 / 3, 0, 0, 1.52e9 + 0.1, 0]
