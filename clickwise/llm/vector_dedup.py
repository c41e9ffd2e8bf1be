"""Near-duplicate vectors by cross-polytope hashing.

Vectors are turned by fast pseudo-random rotations (sign flips and Hadamard
transforms).  The coordinate of largest size, with its sign, is a hash; ``CODES`` of them
name a bucket in each of ``TABLES`` tables.  Each vector also enters the buckets
reached by its second-best coordinate, so that near neighbours rarely miss each other.
Pairs that share a bucket are compared by exact cosine.

Equal vectors are one node with a weight.  Buckets of more than ``BLOCK`` nodes are compared
block against block in separate tasks.  A comparison returns link counts and a
spanning star of each linked cluster, never the pairs.

Defined results: a vector that is null, zero, or holds null or non-finite numbers
links with nothing; vectors of different lengths don't link; rows that repeat a vec_id are
separate vectors; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.common import read_table, stored
from clickwise.llm.components import connected_components

MIN_COSINE = 0.9
TABLES = 10
CODES = 2
PROBES = CODES + 1
BLOCK = 1024


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; the length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        x = x.reshape(len(x), -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x


def buckets(vectors: np.ndarray) -> np.ndarray:
    """(rows, TABLES, PROBES) bucket numbers of vectors of one length."""
    rows, length = vectors.shape
    size = 1 << max(1, (length - 1).bit_length())
    padded = np.zeros((rows, size))
    padded[:, :length] = vectors
    random = np.random.default_rng([size, length])
    out = np.empty((rows, TABLES, PROBES), np.int64)
    for table in range(TABLES):
        best, second = [], []
        for _ in range(CODES):
            turned = padded
            for _ in range(3):
                turned = _hadamard(turned * random.choice([-1.0, 1.0], size))
            order = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            top = np.take_along_axis(turned, order, axis=1)
            swap = np.abs(top[:, 0]) < np.abs(top[:, 1])
            code = order * 2 + (top < 0)
            best.append(np.where(swap, code[:, 1], code[:, 0]))
            second.append(np.where(swap, code[:, 0], code[:, 1]))
        for probe in range(PROBES):
            number = np.full(rows, table * 65_536 + length % 65_536, np.int64)
            for k in range(CODES):
                number = number * (2 * size) + (second[k] if probe == k + 1 else best[k])
            out[:, table, probe] = number
    return out


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = np.array([len(v) for v in batch["embedding"]], np.int64)
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            vectors = part["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, length).astype(float)
            found = pa.array(buckets(vectors).ravel())
            offsets = pa.array(np.arange(len(vectors) + 1) * TABLES * PROBES, pa.int32())
            yield pa.RecordBatch.from_arrays([part["node"], part["weight"], part["embedding"], pa.ListArray.from_arrays(offsets, found)],
                                             names=["node", "weight", "embedding", "buckets"])


def _clusters(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest place that links reach from each of ``n`` places."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, left, label[right])
        np.minimum.at(label, right, label[left])
        label = label[label]
        if (label == before).all():
            return label


def _compare(bucket: int, i: int, j: int, rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, links, smallest linked node) within one bucket, or between two of its blocks."""
    unit, codes, weight, node, block = (rows[k] for k in ("unit", "buckets", "weight", "node", "block"))
    table = int(np.flatnonzero((codes[0] == bucket).any(1))[0])
    first, second = np.flatnonzero(block == i), np.flatnonzero(block == j)
    links = np.zeros(len(node), np.int64)
    pairs = []
    for start in range(0, len(first), 128):
        a, b = np.nonzero(unit[first[start : start + 128]] @ unit[second].T >= MIN_COSINE)
        a, b = first[start + a], second[b]
        if i == j:
            a, b = a[a < b], b[a < b]
        pairs.append((a, b))
        # A pair counts in the first bucket that both vectors share.
        seen = np.zeros(len(a), bool)
        for t in range(table + 1):
            for x in range(PROBES):
                for y in range(PROBES):
                    same = codes[a, t, x] == codes[b, t, y]
                    seen |= same if t < table else same & (codes[a, t, x] < bucket)
        np.add.at(links, a[~seen], weight[b[~seen]])
        np.add.at(links, b[~seen], weight[a[~seen]])
    a, b = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.empty(0, np.int64),) * 2
    linked = np.unique(np.concatenate([a, b]))
    return node[linked], links[linked], node[_clusters(len(node), a, b)[linked]]


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each run of rows with the same bucket and blocks; runs may span batches."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
        keys = np.stack([table[c].to_numpy() for c in ("bucket", "i", "j")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        last = int(cuts[-1]) if len(cuts) else 0
        rest = table.slice(last).combine_chunks().to_batches()[0]
        yield from _compare_runs(table.slice(0, last), np.append(0, cuts), keys)
    if rest is not None:
        keys = np.stack([rest[c].to_numpy() for c in ("bucket", "i", "j")])
        yield from _compare_runs(pa.Table.from_batches([rest]), np.array([0, rest.num_rows]), keys)


def _compare_runs(table: pa.Table, cuts: np.ndarray, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    if not table.num_rows:
        return
    table = table.combine_chunks()
    lengths = table["embedding"].chunk(0).value_lengths().to_numpy(zero_copy_only=False)
    values = table["embedding"].chunk(0).flatten().to_numpy(zero_copy_only=False).astype(float)
    ends = np.cumsum(lengths)
    codes = table["buckets"].chunk(0).flatten().to_numpy().reshape(-1, TABLES, PROBES)
    plain = {c: table[c].to_numpy() for c in ("node", "weight", "block")}
    out = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a > 1:
            unit = values[ends[a] - lengths[a] : ends[b - 1]].reshape(b - a, -1)
            unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
            out.append(_compare(*keys[:, a].tolist(), {"unit": unit, "buckets": codes[a:b], **{c: v[a:b] for c, v in plain.items()}}))
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=["node", "links", "least"])


def _in_blocks(members: DataFrame) -> DataFrame:
    """Members (bucket, ...) once for each pair of blocks (i, j) of their bucket that they belong to."""
    sizes = members.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n"))
    placed = members.join(sizes.filter("n > 1").drop("n"), "bucket").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return placed.select("*", other).select(
        "bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node")


def vector_components(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    rows = stored(vectors.select("vec_id", "embedding", usable.alias("usable")), "vectors")
    nodes = rows.filter("usable").groupBy("embedding").agg(F.min("vec_id").alias("least_id"), F.count("*").alias("weight"))
    nodes = stored(nodes.withColumn("node", F.xxhash64("embedding")), "nodes")
    hashed = stored(nodes.select("node", "weight", "embedding").mapInArrow(
        _hashed, "node long, weight long, embedding array<float>, buckets array<long>"), "hashed")
    placed = _in_blocks(hashed.select(F.explode("buckets").alias("bucket"), "node")).join(hashed, "node")
    ordered = placed.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
    found = stored(ordered.select("bucket", "i", "j", "block", "node", "weight", "embedding", "buckets")
                   .mapInArrow(_compare_groups, "node long, links long, least long"), "vector-links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = nodes.join(links, "node", "left").join(components.withColumnRenamed("a", "node"), "node", "left").select(
        "embedding", "least_id", F.coalesce("m", "node").alias("cluster"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"))
    about = placed.join(placed.groupBy("cluster").agg(F.min("least_id").alias("component")), "cluster").drop("cluster", "least_id")
    key = F.when(F.col("usable"), F.col("embedding"))
    joined = rows.withColumn("embedding", key).join(about, "embedding", "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and component of every embedding."""
    return vector_components(read_table(spark, data_dir, "embeddings"))
