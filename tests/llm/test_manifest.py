"""The Merkle manifest against a tree that is built here node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from clickwise.llm import manifest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """(root, siblings of each node as one list) of a list of digests."""
    paths, places, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        runs = [level[i : i + 16] for i in range(0, len(level), 16)]
        for path, place in zip(paths, places):
            run = runs[place // 16]
            path += run[: place % 16] + run[place % 16 + 1 :]
        places, level = [p // 16 for p in places], [_hash(*run) for run in runs]
    return level[0], paths


def _plain(rows):
    """(doc_id, leaf, subroot, root, siblings) of every (doc_id, source, ...)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _leaf(*row), row[0]))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: _tree([r[2] for r in sorted(groups[name])]) for name in names}
    root, above = _tree([trees[name][0] for name in names])
    return sorted((str(r[3]), r[2], trees[name][0], root, "".join(path + above[i]))
                  for i, name in enumerate(names) for r, path in zip(sorted(groups[name]), trees[name][1]))


def _proofs(df):
    leaves = df.select("*", manifest.leaf_digest(*[F.col(c) for c in manifest.FIELDS]).alias("leaf"))
    return manifest.merkle_proofs(leaves, "source", "doc_id")


def _found(proofs):
    rows = proofs.select("doc_id", "leaf", "subroot", "root", manifest.siblings(F.col("proof"))).collect()
    return sorted((str(r[0]), *r[1:]) for r in rows)


def test_proofs_match_a_plain_tree_on_odd_documents(docs, rows, no_docs):
    proofs = _proofs(docs)
    assert _found(proofs) == _plain([(r[0], r[3], r[2], r[4], r[1]) for r in rows])
    assert proofs.filter(manifest.folded(F.col("leaf"), F.col("proof")) == F.col("root")).count() == len(rows)
    assert not proofs.filter(manifest.folded(F.sha2(F.lit("x"), 256), F.col("proof")) == F.col("root")).count()
    assert set(docs.columns) < set(proofs.columns)
    assert _proofs(no_docs).count() == 0


@pytest.mark.parametrize("sizes", [(1,), (16, 17, 1), (256, 257), (4097, 2, 300), (1,) * 300])
def test_trees_of_every_height_match(spark, sizes):
    rows = [(i * 7 - 50, f"s{g}é", None, i, f"text {i}") for g, n in enumerate(sizes) for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(5)
    assert _found(_proofs(df)) == _plain(rows)
