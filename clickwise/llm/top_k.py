"""Exact search for the best-scoring vectors of each query by histograms.

Vectors become whole numbers (``SCALE`` steps a unit) and a score is their inner product.  All
queries meet all vectors, block against block in separate tasks.  Each task counts its scores in
``BINS`` ranges for each query; the summed counts tell which range holds the kth best
score, and the next round splits that range, until it is a single score.  A last round keeps what is
better, and of equal scores the smallest ids.  Scores are computed anew in each round, never stored.

Counts below a task's own kth best can't matter and stay in the task, so a round sends at most k
counts for each query and block.

Defined results: vectors that are null or hold null or non-finite numbers take no part; a shorter
vector counts as filled up with zeros; a query never finds its own row, but finds others that repeat its
id; with fewer than k other vectors, all are found; an empty table gives an empty result.
Scores are exact while they fit in 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.common import read_table, stored
from clickwise.llm.whitening import finite

SCALE = 256
NEAREST = 5
QUERY_STEP = 50
BINS = 1024
# Vectors in a block, and queries whose scores a task holds at once.
BLOCK = 4096
CHUNK = 128
# Doubles hold whole numbers up to here exactly.
EXACT = 2**53


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` (vec_id, embedding) as (row, vec_id, x), numbered by row."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = vectors.filter(finite(F.col("embedding"))).select("vec_id", steps.alias("x"))
    return stored(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")


def _blocks(rows: DataFrame, count: int, *state: str) -> DataFrame:
    """``rows`` dealt into ``count`` blocks (block, members) by a hash of their number."""
    block = F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")
    return rows.groupBy(block.alias("block")).agg(F.collect_list(F.struct("row", "vec_id", "x", *state)).alias("members"))


def _matrix(members: pa.StructArray, width: int) -> np.ndarray:
    x = members.field("x")
    lengths = x.value_lengths().to_numpy(zero_copy_only=False)
    values = x.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _scores(queries: pa.StructArray, others: pa.StructArray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(queries, scores, is another row) for some queries at a time against all of ``others``."""
    width = max(int(np.max(m.field("x").value_lengths().to_numpy(zero_copy_only=False), initial=0)) for m in (queries, others))
    a, b = _matrix(queries, width), _matrix(others, width)
    # Products of doubles are much faster and just as exact below their limit.
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width < EXACT:
        a, b = a.astype(float), b.astype(float)
    own, rows = queries.field("row").to_numpy(), others.field("row").to_numpy()
    for start in range(0, len(a), CHUNK):
        part = slice(start, start + CHUNK)
        yield part, (a[part] @ b.T).astype(np.int64), own[part, None] != rows


def _per_pair(found: Callable, names: list[str]) -> Callable:
    """Apply ``found`` to every pair of blocks and some of its queries; it returns columns, the place of the query first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                queries, others = (batch[c].slice(i, 1).flatten() for c in ("queries", "others"))
                for part, scores, other in _scores(queries, others):
                    few = queries.slice(part.start, CHUNK)
                    place, *columns = found(few, others, scores, other)
                    yield pa.RecordBatch.from_arrays([few.field("row").take(pa.array(place)), *map(pa.array, columns)], names=names)

    return run


def _histogram(width: int) -> Callable:
    """Counts of the scores in ``BINS`` ranges of ``width`` from each query's low end up."""

    def found(queries, others, scores, other):
        low, need = (queries.field(c).to_numpy() for c in ("low", "need"))
        away = scores - low[:, None]
        inside = other & (away >= 0) & (away < BINS * width)
        place = np.nonzero(inside)[0]
        counts = np.bincount(place * BINS + away[inside] // width, minlength=len(low) * BINS).reshape(-1, BINS)
        above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
        place, bins = np.nonzero((counts > 0) & (above < need[:, None]))
        return place, bins, counts[place, bins]

    return _per_pair(found, ["row", "bin", "n"])


def _best(queries, others, scores, other):
    """All scores above the kth best, and of those equal to it the smallest ids."""
    low, need = (queries.field(c).to_numpy() for c in ("low", "need"))
    ids = others.field("vec_id").to_numpy()
    place, column = np.nonzero(other & (scores > low[:, None]))
    places, columns = [place], [column]
    for q, equal in enumerate(other & (scores == low[:, None])):
        ties = np.flatnonzero(equal)
        ties = ties[np.argsort(ids[ties], kind="stable")[: need[q]]]
        places.append(np.full(len(ties), q))
        columns.append(ties)
    place, column = np.concatenate(places), np.concatenate(columns)
    return place, ids[column], scores[place, column]


def top_k(rows: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """For each query among ``rows`` (row, vec_id, x) its ``k`` best others: (query_id, rank, vec_id, score)."""
    longest = F.aggregate("x", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double"))
    n, most, asked = rows.agg(F.count("*"), F.max(longest), F.count_if(is_query)).first()
    k = min(k, n - 1)
    queries = rows.filter(is_query)
    if k <= 0 or not asked:
        return queries.limit(0).select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    blocks, query_blocks = (-(-count // BLOCK) for count in (n, asked))
    others = stored(_blocks(rows, blocks), "blocks")
    others = others.select("block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"), F.col("members").alias("others"))

    def met(state: DataFrame) -> DataFrame:
        """Every pair of a block of queries, each with its ``state``, and a block of vectors."""
        asking = _blocks(queries.join(state, "row"), query_blocks, "low", "need")
        asking = asking.select(F.col("block").alias("query_block"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                               F.col("members").alias("queries"))
        return asking.hint("merge").join(others, ["block", "query_block"]).select("queries", "others")

    # No score is further from 0 than the greatest squared length.
    bound = min(int(most * (1 + 1e-9)) + 1, 2**58)
    span = 1
    while span <= 2 * bound:
        span *= BINS
    state = queries.select("row", F.lit(-bound).alias("low"), F.lit(k).alias("need"))
    while span > 1:
        width = span // BINS
        counts = met(state).mapInArrow(_histogram(width), "row long, bin long, n long").groupBy("row", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("row").orderBy(F.desc("bin"))
        counts = counts.withColumn("above", F.sum("n").over(down) - F.col("n")).join(state, "row")
        # The lowest range that is still needed holds the kth best score.
        last = counts.filter("above < need").groupBy("row").agg(F.min_by(F.struct("bin", "above", "low", "need"), "bin").alias("at"))
        state = stored(last.select("row", (F.col("at.low") + F.col("at.bin") * width).alias("low"),
                                   (F.col("at.need") - F.col("at.above")).cast("int").alias("need")), "ranges")
        span = width
    found = met(state).mapInArrow(_per_pair(_best, ["row", "vec_id", "score"]), "row long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    names = queries.select("row", F.col("vec_id").alias("query_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).join(names, "row").select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matches of every fiftieth vector among all others."""
    rows = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return top_k(rows, F.col("vec_id") % QUERY_STEP == 0)
