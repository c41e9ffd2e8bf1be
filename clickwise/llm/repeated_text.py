"""Remove passages that repeat an earlier document, byte for byte.

A byte goes when some string of ``WIDTH`` bytes that covers it also starts in a
document with a smaller id.  Documents are stored in blocks, in id order, so the
order of two blocks tells which document comes first.

1. Every document is sampled at the positions of a difference cover modulo
   ``PERIOD``.  Wherever two equal strings start, some offset is sampled in both,
   and there they share a block of ``SAMPLE`` bytes.  Sample blocks that occur only once
   rule out all strings around them.
2. The suffixes left go, by a hash of their first ``WIDTH`` bytes, into buckets.  One
   bucket is sorted at a time, which bounds memory and disk; a tie means that an
   earlier block starts with the same bytes.

Blocks send sorted keys, packed, and get one bit back for each: a key
shared by very many documents counts once for each block.

Defined results: a null text is empty; rows that repeat a doc_id don't count as
earlier than one another; a null id comes before all others; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.common import read_table, stored

WIDTH = 50
PERIOD = 21
# Every difference modulo 21 is one of two of these residues.
COVER = (3, 6, 7, 12, 14)
SAMPLE = WIDTH - PERIOD + 1
BLOCK_BYTES = 1 << 20
# Keys that one task sorts at once.
PART_KEYS = 3_000_000
# Buckets that are sorted one after another.
ROUNDS = 2

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
_BLOCK = "block long, ids array<long>, sizes array<int>, data binary"


class Hasher:
    """Hashes of all strings of one length in a text, by prefix sums modulo 2 ** 64."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(0, np.uint64)

    def __call__(self, data: np.ndarray, width: int, at: np.ndarray) -> np.ndarray:
        """Hashes of the strings of ``width`` bytes that start at ``at``."""
        n = len(data)
        if len(self.powers) < n:
            self.powers = np.cumprod(np.full(n, _BASE, np.uint64))
            self.inverses = np.cumprod(np.full(n, _INVERSE, np.uint64))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.powers[:n], out=sums[1:])
        h = (sums[at + width] - sums[at]) * self.inverses[at]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(29))


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join documents, sorted by id, into blocks whose numbers keep that order; rows of one id stay together."""
    number = TaskContext.get().partitionId() << 32
    ids, texts, size = [], [], 0

    def block() -> pa.RecordBatch:
        columns = [[number], [ids], [[len(t) for t in texts]], [b"".join(texts)]]
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["block", "ids", "sizes", "data"])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            if size >= BLOCK_BYTES and doc_id != ids[-1]:
                yield block()
                number, ids, texts, size = number + 1, [], [], 0
            ids.append(doc_id)
            texts.append((text or "").encode())
            size += len(texts[-1])
    if ids:
        yield block()


class Block:
    """One block's documents and the positions where their strings may start."""

    def __init__(self, row: dict, hasher: Hasher):
        self.ids, self.number = row["ids"], row["block"]
        self.sizes = np.array(row["sizes"], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.data = np.frombuffer(row["data"], np.uint8)
        self.hasher = hasher
        # Equal neighbours in id share a rank, so that neither counts as earlier.
        self.ranks = np.cumsum([0] + [a != b for a, b in zip(self.ids[1:], self.ids)])

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Sampled positions and the keys of their blocks."""
        cover = np.arange(0, self.sizes.max(initial=0) + PERIOD, PERIOD)[:, None] + np.array(COVER)
        counts = np.searchsorted(cover.ravel(), np.maximum(0, self.sizes - SAMPLE + 1))
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(self.ends - self.sizes, counts) + cover.ravel()[place]
        return at, self.hasher(self.data, SAMPLE, at)

    def open_starts(self, samples: np.ndarray) -> np.ndarray:
        """One flag a byte: a string that starts there holds one of ``samples``."""
        count = np.zeros(len(self.data) + 1, np.int32)
        count[samples + 1] = 1
        np.cumsum(count, out=count)
        flags = np.zeros(len(self.data), bool)
        last = max(0, len(self.data) - WIDTH + 1)
        flags[:last] = count[PERIOD : PERIOD + last] > count[:last]
        # Strings may not run beyond their document.
        for start, end in zip(np.maximum(self.ends - self.sizes, self.ends - WIDTH + 1).tolist(), self.ends.tolist()):
            flags[start:end] = False
        return flags

    def suffixes(self, open_starts: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Positions and keys of the strings that ``open_starts`` leaves."""
        start = np.flatnonzero(np.unpackbits(np.frombuffer(open_starts, np.uint8), count=len(self.data)))
        return start, self.hasher(self.data, WIDTH, start)


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, byte by byte place, which compresses well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def _edges(parts: int, low: int, high: int) -> np.ndarray:
    """Smallest keys of the parts from ``low`` to ``high``, out of ``parts`` equal ranges."""
    return np.array([min(part * 2**64 // parts, 2**64 - 1) for part in range(low, high + 1)], np.uint64)


def _send(number: int, keys: np.ndarray, repeated: np.ndarray, parts: int, low: int, high: int) -> pa.RecordBatch:
    """One row for each part from ``low`` to ``high``: its keys, and which of them the block holds in several documents."""
    cuts = np.searchsorted(keys, _edges(parts, low, high))
    cuts[-1] = len(keys) if high == parts else cuts[-1]
    rows = [(part, number, _pack(keys[a:b]), np.packbits(repeated[a:b]).tobytes())
            for part, a, b in zip(range(low, high), cuts[:-1], cuts[1:]) if a < b]
    columns = zip(*rows) if rows else [[]] * 4
    types = {"part": pa.int32(), "block": pa.int64(), "keys": pa.binary(), "repeated": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


_SENT = "part int, block long, keys binary, repeated binary"
_REPLY = "block long, part int, n int, flags binary"


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of ``keys`` by value, where each value begins in it, and the number of the value at each place."""
    spare = np.uint64(0xFFFFFF)
    if len(keys) < 1 << 24 and not (keys & spare).any():
        # Room for the place in the key itself: one plain sort, which is much faster.
        both = np.sort(keys | np.arange(len(keys), dtype=np.uint64))
        order, ordered = (both & spare).astype(np.int64), both & ~spare
    else:
        order = np.argsort(keys)
        ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[: len(keys)]
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def _compare(earlier_only: bool):
    """Tell each block which of its keys an earlier block has, or else any other document."""

    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["block"])
        keys = [_unpack(r["keys"]) for r in rows]
        sizes = [len(k) for k in keys]
        order, first, group = _grouped(np.concatenate(keys))
        flags = np.zeros(len(order), bool)
        if earlier_only:
            flags[order] = order > np.minimum.reduceat(order, first)[group]
        else:
            flags[order] = (np.diff(np.append(first, len(order))) > 1)[group]
            flags |= np.concatenate([np.unpackbits(np.frombuffer(r["repeated"], np.uint8), count=n) for r, n in zip(rows, sizes)]).astype(bool)
        cuts = np.cumsum(sizes)
        packed = [np.packbits(flags[b - n : b]).tobytes() for b, n in zip(cuts, sizes)]
        return pa.table({"block": pa.array([r["block"] for r in rows], pa.int64()), "part": pa.array([r["part"] for r in rows], pa.int32()),
                         "n": pa.array(sizes, pa.int32()), "flags": pa.array(packed, pa.binary())})

    return run


def _in_block(keys: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the distinct key of each, whether an earlier document has each, whether several documents have a distinct key."""
    if not len(keys):
        return keys, np.empty(0, np.int64), np.empty(0, bool), np.empty(0, bool)
    order, first, group = _grouped(keys)
    rank = ranks[order]
    low = np.minimum.reduceat(rank, first)
    inverse, earlier = np.empty(len(keys), np.int64), np.empty(len(keys), bool)
    inverse[order] = group
    earlier[order] = rank > low[group]
    return keys[order[first]], inverse, earlier, low < np.maximum.reduceat(rank, first)


def _flags(replies: list[dict] | None) -> np.ndarray:
    """The bits of all parts, in key order."""
    parts = sorted(replies or [], key=lambda r: r["part"])
    bits = [np.unpackbits(np.frombuffer(r["flags"], np.uint8), count=r["n"]) for r in parts]
    return np.concatenate(bits).astype(bool) if bits else np.empty(0, bool)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _doc_of(block: Block, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(block.ends, at, side="right")


def _with_replies(blocks: DataFrame, replies: DataFrame, name: str) -> DataFrame:
    grouped = replies.groupBy("block").agg(F.collect_list(F.struct("part", "n", "flags")).alias(name))
    return blocks.join(grouped, "block", "left")


def _sampled_keys(block: Block) -> tuple[np.ndarray, tuple]:
    """Sampled positions, and ``_in_block`` of their keys; 40 bits are enough to rule strings out, and travel lighter."""
    at, keys = block.samples()
    return at, _in_block(keys & np.uint64(0xFFFFFFFFFF000000), block.ranks[_doc_of(block, at)])


def _send_samples(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for row in _rows(batches):
            _, (keys, _, _, several) = _sampled_keys(Block(row, hasher))
            yield _send(row["block"], keys, several, parts, 0, parts)

    return run


def _open_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with one bit a byte for the strings that samples don't rule out."""
    hasher = Hasher()
    for batch in batches:
        for i in range(batch.num_rows):
            one = batch.slice(i, 1)
            row = one.to_pylist()[0]
            block = Block(row, hasher)
            at, (_, key, _, _) = _sampled_keys(block)
            flags = block.open_starts(at[_flags(row["shared"])[key]])
            bits = pa.array([np.packbits(flags).tobytes()], pa.binary())
            names = ["block", "ids", "sizes", "data"]
            yield pa.RecordBatch.from_arrays([one[c] for c in names] + [bits], names=[*names, "open"])


def _send_suffixes(parts: int, low: int, high: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        first, last = _edges(parts, low, high)[[0, -1]]
        for row in _rows(batches):
            _, keys = Block(row, hasher).suffixes(row["open"])
            keys = np.unique(keys[(keys >= first) & ((keys < last) | (high == parts))])
            yield _send(row["block"], keys, np.zeros(0, bool), parts, low, high)

    return run


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) for each row of ``docs`` (doc_id, text).

    ``kept`` holds the remaining bytes, which may cut a character in two.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = stored(ordered.mapInArrow(_to_blocks, _BLOCK), "blocks")
    total = blocks.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    parts = ROUNDS * max(1, total // (PART_KEYS * ROUNDS))
    samples = stored(blocks.mapInArrow(_send_samples(parts), _SENT).groupBy("part").applyInArrow(_compare(False), _REPLY), "samples")
    blocks = stored(_with_replies(blocks, samples, "shared").mapInArrow(_open_blocks, _BLOCK + ", open binary"), "open-blocks")
    found = None
    for turn in range(ROUNDS):
        sent = blocks.mapInArrow(_send_suffixes(parts, parts * turn // ROUNDS, parts * (turn + 1) // ROUNDS), _SENT)
        bucket = stored(sent.groupBy("part").applyInArrow(_compare(True), _REPLY), "suffixes")
        found = bucket if found is None else found.unionByName(bucket)
    return stored(_with_replies(blocks, found, "earlier").mapInArrow(_results, _RESULT), "kept-text")


def _results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = Hasher()
    for row in _rows(batches):
        block = Block(row, hasher)
        at, keys = block.suffixes(row["open"])
        _, inverse, earlier, _ = _in_block(keys, block.ranks[_doc_of(block, at)])
        at = at[earlier | _flags(row["earlier"])[inverse]]
        change = np.zeros(len(block.data) + 1, np.int32)
        change[at] += 1
        change[at + WIDTH] -= 1
        gone = np.cumsum(change)[:-1] > 0
        out = []
        for doc_id, start, end in zip(block.ids, block.ends - block.sizes, block.ends):
            cut = gone[start:end]
            kept = block.data[start:end][~cut].tobytes()
            spans = int(np.count_nonzero(np.diff(cut.astype(np.int8), prepend=0) == 1))
            out.append((doc_id, int(end - start), int(cut.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses to earlier ones."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")
