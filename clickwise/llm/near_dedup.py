"""Near-duplicate documents by one-permutation MinHash.

A document's set holds its distinct runs of ``SHINGLE`` words.  One hash of each
element fills ``BINS`` bins with their smallest value; an empty bin borrows from
the first filled bin of its own random order (optimal densification).  Bands of
``ROWS`` bins give the buckets.

Documents with equal sets are one node.  In each bucket every node is compared
with one hub only, so a bucket of n nodes gives n - 1 pairs.  Pairs are confirmed
on the full sets.  While some bucket of different components is too large for one task,
all mixed buckets get another round with another hub, until a round links nothing more.  In the buckets
that are still mixed then, all members are compared, block against block in separate tasks.
Alike documents meet in many buckets, so buckets with the same smallest node are compared as one.

A pair at a threshold of 85 percent misses all bands with a probability of about 4e-7, at 80 percent 5e-5.

Defined results: a text without words, or null, has an empty set and links with
nothing; a text of fewer than ``SHINGLE`` words is one element; rows that repeat a
doc_id belong to one component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.common import discard, read_table, stored
from clickwise.llm.components import connected_components

SHINGLE = 5
# Linked when 100 * intersection >= percent * union.
PERCENT = 85
# A corpus keeps one text of each group that is alike to this degree.
CORPUS_PERCENT = 80
BINS = 128
ROWS = 5
BANDS = BINS // ROWS
# Most members of a bucket that meet as many others in one task, and the bytes of their sets.
BLOCK = 2048
BLOCK_BYTES = 8 << 20
# Cells of the table of sets and elements that a task looks at together.
CELLS = 1 << 23

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number of words."""

    LIMIT = 1_000_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's word runs."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE, len(h))
    run = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        run = _mixed(run * _MIX + h[k : k + len(run)])
    return np.unique(run)


def _borrow_order() -> np.ndarray:
    """For each bin, the place of every other bin in its own random order."""
    random = np.random.default_rng(20180310)
    return np.argsort(random.random((BINS, BINS)), axis=1)


def signature(elements: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The densified one-permutation signature of a sorted set."""
    edges = np.arange(BINS + 1, dtype=np.float64) * 2.0 ** (64 - BINS.bit_length() + 1)
    first = np.searchsorted(elements, edges[:-1].astype(np.uint64))
    last = np.append(first[1:], len(elements))
    full = np.flatnonzero(first < last)
    source = np.arange(BINS)
    empty = np.flatnonzero(first >= last)
    source[empty] = full[order[np.ix_(empty, full)].argmin(1)]
    return elements[first[source]]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes, order = WordHashes(), _borrow_order()
    for batch in batches:
        sizes, digests, bands = [], [], []
        for text in batch["text"]:
            elements = shingle_set(text.as_py(), hashes)
            sizes.append(len(elements))
            digests.append(xxhash.xxh3_128_digest(elements.tobytes()) if len(elements) else None)
            if len(elements):
                rows = signature(elements, order)[: BANDS * ROWS].reshape(BANDS, ROWS)
                key = np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    key = _mixed(key * _MIX + rows[:, k])
                bands.append(key.view(np.int64))
            else:
                bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sets = [shingle_set(text.as_py(), hashes).tobytes() for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array(sets, pa.binary())], names=["node", "elements"])


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["elements"], batch["hub_elements"]):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                common = 0
                if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                    place = np.searchsorted(b, a)
                    common = int((b[np.minimum(place, len(b) - 1)] == a).sum())
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch["node"], batch["hub"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _common_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The size of the intersection of each set of ``left`` with each of ``right``, both given as places in ``sets``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders > 1
    column = (np.cumsum(shared) - 1)[element]
    owner, column = owner[shared[element]], column[shared[element]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    columns = max(1, CELLS // len(sets))
    for start in range(0, int(shared.sum()), columns):
        low, high = np.searchsorted(column, [start, start + columns])
        held = np.zeros((len(sets), int(column[high - 1]) - start + 1), np.float32)
        held[owner[low:high], column[low:high] - start] = 1
        common += held[left] @ held[right].T
    return common


def _block_links(percent: int):
    """Links between the blocks of a bucket, no more than join their components; rows come sorted by bucket and blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("band", "low", "high", "block", "node", "component", "elements")
        rows = (row for batch in batches for row in zip(*(batch[n].to_pylist() for n in names)))
        for (_, low, high), group in groupby(rows, key=itemgetter(0, 1, 2)):
            _, _, _, block, node, component, elements = zip(*group)
            left, right = (np.flatnonzero(np.array(block) == b) for b in (low, high))
            if not len(left) or not len(right):
                continue
            sets = [np.frombuffer(e, np.uint64) for e in elements]
            size = np.array([len(s) for s in sets])
            common = _common_counts(sets, left, right)
            # The same as 100 * common >= percent * union, with whole numbers that fit a double.
            alike = (100.0 + percent) * common >= percent * np.add.outer(size[left], size[right])
            root, links = {c: c for c in component}, []
            for i, j in np.argwhere(alike):
                ends = []
                for place in (left[i], right[j]):
                    top = component[place]
                    while root[top] != top:
                        root[top] = top = root[root[top]]
                    ends.append(top)
                if ends[0] != ends[1]:
                    root[ends[0]] = ends[1]
                    links.append((node[left[i]], node[right[j]]))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])

    return run


def _fit_one_task(members: DataFrame) -> bool:
    """Whether each bucket is small enough to be compared in one task."""
    large = (F.count("*") > BLOCK) | (F.sum("size") * 8 > BLOCK_BYTES)
    return not members.groupBy("band").agg(large.alias("large")).filter("large").limit(1).count()


def _remaining_links(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the ``members`` of mixed buckets."""
    rest = members.select(F.col("least_node").alias("band"), "node", "component", "size").distinct()
    mixed = rest.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n"),
                                     F.sum("size").alias("elements"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("elements") * 8 / BLOCK_BYTES)).cast("int")
    rest = rest.join(mixed.filter("least < most").select("band", blocks.alias("blocks")).hint("merge"), "band")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # Each block meets every block of its bucket, itself included.
    met = rest.select("band", "node", "component", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    met = met.select("band", "node", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    dealt = met.hint("merge").join(sets, "node").repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
    return dealt.mapInArrow(_block_links(percent), "a long, b long")


def _mixed_buckets(members: DataFrame, turn: int) -> DataFrame:
    """Members (band, node, size, component) of the buckets that hold several components, each with its bucket's hub."""
    # The first hub is the smallest node, later ones have the smallest hash: the same in most buckets that share nodes.
    rank = F.col("node") if turn == 0 else F.xxhash64("node", F.lit(turn))
    hubs = members.groupBy("band").agg(
        F.min_by(F.struct("node", "component", "size"), rank).alias("hub"),
        F.min("node").alias("least_node"), F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    hubs = hubs.select("band", "least_node", F.col("hub.node").alias("hub"), F.col("hub.component").alias("hub_component"),
                       F.col("hub.size").alias("hub_size"))
    return members.join(hubs.hint("merge"), "band")


def _placed(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """``nodes`` with the component of each, which is its own until something links it."""
    return (nodes.join(components.withColumnRenamed("a", "node"), "node", "left")
            .withColumn("component", F.coalesce("m", "node")).drop("m"))


def _repeated_ids(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges between the nodes of rows that share a doc_id but not a text."""
    ids = sketches.select("doc_id", "digest").join(nodes.select("digest", "node"), "digest")
    several = ids.groupBy("doc_id").agg(F.min("node").alias("b"), F.max("node").alias("high")).filter("b < high")
    return stored(ids.join(several, "doc_id").filter("node != b").select(F.col("node").alias("a"), "b").distinct(), "links")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text), linked from ``percent`` on."""
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(_sketches, "doc_id long, n_shingles long, digest binary, bands array<long>"), "sketches")
    nodes = stored(sketches.filter("digest is not null and doc_id is not null").groupBy("digest")
                   .agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands"), F.any_value("n_shingles").alias("size")), "nodes")
    members = nodes.select(F.explode("bands").alias("band"), "node", "size")
    # Buckets grow with the documents, so neither side is ever broadcast.
    shared = members.groupBy("band").count().filter("count > 1").select("band").hint("merge")
    members = stored(members.join(shared, "band"), "members")
    # Tables of a round go when the next one has its own.
    sets = _full_sets(docs, members.select("node").distinct())
    links = [_repeated_ids(sketches, nodes)]
    components, turn = connected_components(links[0]), 0
    while True:
        # Buckets of one component are settled and leave.
        before, members = members, stored(_mixed_buckets(_placed(members.select("band", "node", "size"), components), turn), "members")
        if turn and _fit_one_task(members):
            discard(before)
            rest = members
            break
        # Sets of too different sizes can't be alike and needn't travel.
        near = 100 * F.least("size", "hub_size") >= percent * F.greatest("size", "hub_size")
        pairs = stored(members.filter(near & (F.col("component") != F.col("hub_component"))).select("node", "hub").distinct(), "pairs")
        links.append(stored(_confirm(sets, pairs, percent), "links"))
        discard(before, pairs)
        if not links[-1].limit(1).count():
            rest = members.filter("node != hub")
            break
        components = _joined(components, links)
        turn += 1
    links.append(stored(_remaining_links(sets, rest, percent), "links"))
    if links[-1].limit(1).count():
        components = _joined(components, links)
    discard(members, sets, *links)
    of_digest = _placed(nodes.select("digest", "node"), components).select("digest", "component")
    rows = sketches.select("doc_id", "n_shingles", "digest").join(of_digest, "digest", "left")
    component = F.coalesce("component", "doc_id")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _joined(components: DataFrame, links: list[DataFrame]) -> DataFrame:
    """The components of all ``links``, in place of earlier ones."""
    joined = connected_components(reduce(DataFrame.unionByName, links))
    discard(components)
    return joined


def _full_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, elements) of the documents ``nodes``, which are too many to broadcast in a large table."""
    texts = docs.withColumnRenamed("doc_id", "node").join(nodes.hint("merge"), "node")
    return stored(texts.mapInArrow(_sets, "node long, elements binary"), "sets")


def _confirm(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (node, hub) whose full sets are similar enough, as edges (a, b)."""
    hubs = sets.select(F.col("node").alias("hub"), F.col("elements").alias("hub_elements"))
    joined = pairs.hint("merge").join(sets, "node").hint("merge").join(hubs, "hub")
    return joined.select("node", "hub", "elements", "hub_elements").mapInArrow(_confirmed(percent), "a long, b long")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def one_per_component(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The smallest document of each near-duplicate component, with its own columns."""
    kept = near_duplicates(docs, CORPUS_PERCENT).filter("kept or kept is null").select("doc_id").distinct()
    # Packed, so that no column of the documents can clash with the key.
    rows = docs.select("doc_id", F.struct("*").alias("row")).alias("rows")
    return rows.join(kept.alias("kept"), F.col("rows.doc_id").eqNullSafe(F.col("kept.doc_id")), "left_semi").select("row.*")
