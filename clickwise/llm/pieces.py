"""SentencePiece tokens of documents, by suffix-array matching.

The new words of a batch are joined into one text whose suffixes are sorted.  A
binary search finds where each vocabulary piece occurs; the occurrences, sorted
by position, are the edges along which neighbouring symbols merge, best piece
first, as byte-pair vocabularies ask.  Words seen before are remembered, so a worker
encodes each word about once.  Token ids equal those of the model's own encoder.

The model must be a byte-pair model with byte fallback and without text
normalization, whose pieces hold the space mark at their start only.

Defined results: a null text gives null tokens, an empty one none; any text comes
back from its tokens unchanged, except that the space mark itself (U+2581) comes
back as a space.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from clickwise.llm.common import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
LONGEST = 48
SHORT = 8
NONE = -np.inf


@dataclass(frozen=True)
class Vocabulary:
    """Pieces in UTF-8 with their scores; ``ids`` and ``byte_ids`` are the model's token ids."""

    pieces: list[bytes]
    scores: np.ndarray
    ids: np.ndarray
    byte_ids: np.ndarray
    token_bytes: list[bytes]


def read_vocabulary(path: str) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    is_byte = {int(i): b for b, i in enumerate(byte_ids)}
    plain = [i for i in range(size) if not special[i] and i not in is_byte]
    if any(SPACE in names[i].lstrip(SPACE) or "\n" in names[i] or len(names[i].encode()) > LONGEST for i in plain):
        raise ValueError("pieces must hold the space mark at their start only, no line feed, and at most 48 bytes")
    token_bytes = [b"" if special[i] else bytes([is_byte[i]]) if i in is_byte else names[i].replace(SPACE, " ").encode()
                   for i in range(size)]
    return Vocabulary([names[i].encode() for i in plain], np.array([model.get_score(i) for i in plain]),
                      np.array(plain, np.int32), byte_ids, token_bytes)


def _windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int = LONGEST) -> np.ndarray:
    """The ``width`` bytes from each start, cut at its end, as rows of big-endian 64-bit words."""
    padded = np.append(data, np.zeros(LONGEST, np.uint8))
    words = []
    for offset in range(0, width, 8):
        word = np.zeros(len(starts), np.uint64)
        for k in range(offset, offset + 8):
            word = (word << np.uint64(8)) | np.where(starts + k < ends, padded[starts + k], 0).astype(np.uint64)
        words.append(word)
    return np.stack(words)


class PieceMatcher:
    """Finds all occurrences of the vocabulary's pieces in a text."""

    def __init__(self, vocabulary: Vocabulary):
        self.lengths = np.array([len(p) for p in vocabulary.pieces], np.int64)
        joined = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)
        ends = np.cumsum(self.lengths)
        self.words = _windows(joined, ends - self.lengths, ends)
        # Ones where a piece has bytes: suffixes are compared up to the piece's length.
        self.masks = _windows(np.full(len(joined), 255, np.uint8), ends - self.lengths, ends)

    def _bound(self, suffixes: np.ndarray, after: bool) -> np.ndarray:
        """For each piece, the first sorted suffix not below it, or ``after`` those that start with it."""
        low = np.zeros(len(self.lengths), np.int64)
        high = np.full(len(self.lengths), suffixes.shape[1], np.int64)
        while (open_ := low < high).any():
            middle = np.minimum((low + high) // 2, suffixes.shape[1] - 1)
            below, same = np.zeros(len(low), bool), np.ones(len(low), bool)
            for word, mask, row in zip(self.words, self.masks, suffixes):
                part = row[middle] & mask
                below |= same & (part < word)
                same &= part == word
            up = open_ & (below | same if after else below)
            low = np.where(up, middle + 1, low)
            high = np.where(open_ & ~up, middle, high)
        return low

    def edges(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences as (start * 64 + length, piece), sorted; suffixes run from ``starts`` to ``ends``."""
        # Most suffixes are short and need few bytes to sort.
        short = ends - starts <= SHORT
        found = [self._matches(data, starts[part], ends[part], width) for part, width in ((short, SHORT), (~short, LONGEST)) if part.any()]
        # One number for each edge, so that a plain sort does.
        packed = np.sort(np.concatenate(found)) if found else np.empty(0, np.int64)
        return packed >> 20, packed & 0xFFFFF

    def _matches(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
        suffixes = _windows(data, starts, ends, width)
        order = np.lexsort(suffixes[::-1])
        suffixes = suffixes[:, order]
        low, high = self._bound(suffixes, False), self._bound(suffixes, True)
        counts = high - low
        piece = np.repeat(np.arange(len(counts)), counts)
        place, _ = _gather(order, low, counts)
        # Longer pieces, and those of zero bytes, would match what lies beyond a suffix's end.
        inside = starts[place] + self.lengths[piece] <= ends[place]
        place, piece = place[inside], piece[inside]
        return (starts[place] * 64 + self.lengths[piece]) << 20 | piece


class Encoder:
    """Encodes and decodes texts; remembers the tokens of up to ``LIMIT`` words."""

    LIMIT = 400_000
    # Words whose suffixes are sorted together; bounds a worker's memory.
    AT_ONCE = 30_000
    # Characters from which a word's pairs are kept in a heap instead of being merged along with other words'.
    LONG_WORD = 1_000
    # No piece spans what this separates.
    WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.matcher = PieceMatcher(vocabulary)
        self.piece_scores = dict(zip(vocabulary.pieces, vocabulary.scores.tolist()))
        lengths = np.array([len(b) for b in vocabulary.token_bytes])
        self.token_ends = np.cumsum(lengths)
        self.token_lengths = lengths
        self.token_data = np.frombuffer(b"".join(vocabulary.token_bytes), np.uint8)
        self.known: dict[str, int] = {}
        self.tokens, self.ends, self.hits = np.empty(0, np.int32), np.zeros(1, np.int64), np.empty(0, np.int32)

    def _forget(self) -> None:
        """Keep the half of the words that were met most."""
        keep = np.sort(np.argsort(-self.hits, kind="stable")[: self.LIMIT // 2])
        words = list(self.known)
        self.known = {words[k]: place for place, k in enumerate(keep.tolist())}
        self.tokens, counts = _gather(self.tokens, self.ends[keep], self.ends[keep + 1] - self.ends[keep])
        self.ends = np.append(0, np.cumsum(counts))
        self.hits = np.zeros(len(keep), np.int32)

    def _learn(self, words: list[str]) -> None:
        ids, ends = [self.tokens], [self.ends]
        for start in range(0, len(words), self.AT_ONCE):
            found, counts = self._encode_words([w.encode() for w in words[start : start + self.AT_ONCE]])
            ids.append(found)
            ends.append(ends[-1][-1] + np.cumsum(counts))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.tokens, self.ends = np.concatenate(ids), np.concatenate(ends)
        self.hits = np.append(self.hits, np.zeros(len(words), np.int32))

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the number of each word's."""
        data = np.frombuffer(b"".join(words), np.uint8)
        word_ends = np.cumsum([len(w) for w in words])
        start = np.flatnonzero((data & 0xC0) != 0x80)
        word = np.searchsorted(word_ends, start, side="right")
        keys, pieces = self.matcher.edges(data, start, word_ends[word])
        end = np.append(start[1:], len(data))
        scores = self.vocabulary.scores

        def find(first: np.ndarray, last: np.ndarray) -> np.ndarray:
            """The piece from each first to last byte, or -1."""
            if not len(keys):
                return np.full(len(first), -1)
            key = first * 64 + (last - first)
            place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            return np.where((keys[place] == key) & (last - first <= LONGEST), pieces[place], -1)

        def merged_score(at: np.ndarray) -> np.ndarray:
            """Score of merging the symbols ``at`` with their right neighbours."""
            right = np.minimum(at + 1, len(start) - 1)
            piece = find(start[at], end[right])
            return np.where((right > at) & (word[at] == word[right]) & (piece >= 0), scores[piece], NONE)

        done = []
        score = merged_score(np.arange(len(start)))
        sizes = np.bincount(word, minlength=len(words))
        for long in np.flatnonzero(sizes > self.LONG_WORD):
            own = slice(*np.searchsorted(word, [long, long + 1]))
            merged = self._merge_long(data, start[own], end[own], score[own])
            done.append((*merged, np.full(len(merged[0]), long)))
        short = sizes[word] <= self.LONG_WORD
        start, end, word, score = start[short], end[short], word[short], score[short]
        while len(start):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(first, len(start)))
            best = np.maximum.reduceat(score, first)
            live = np.repeat(best > NONE, sizes)
            done.append((start[~live], end[~live], word[~live]))
            hit = np.flatnonzero(live & (score == np.repeat(best, sizes)))
            if not len(hit):
                break
            # The leftmost best pair of each word merges.
            hit = hit[np.append(True, word[hit[1:]] != word[hit[:-1]])]
            end[hit] = end[hit + 1]
            live[hit + 1] = False
            place = np.cumsum(live) - 1
            start, end, word, score = start[live], end[live], word[live], score[live]
            hit = place[hit]
            for changed in (hit, np.maximum(hit - 1, 0)):
                score[changed] = merged_score(changed)
        first, last, word = (np.concatenate(x) for x in zip(*done)) if done else (np.empty(0, np.int64),) * 3
        order = np.argsort(first)
        first, last, word = first[order], last[order], word[order]
        piece = find(first, last)
        # A character without a piece becomes one token for each byte.
        counts = np.where(piece >= 0, 1, last - first)
        at = np.repeat(first, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        ids = np.where(np.repeat(piece >= 0, counts), self.vocabulary.ids[np.repeat(piece, counts)],
                       self.vocabulary.byte_ids[data[at]])
        return ids.astype(np.int32), np.bincount(word, weights=counts, minlength=len(words)).astype(np.int64)

    def _merge_long(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last bytes of one word's tokens: a heap gives the best pair, so time grows with the length."""
        base, text = int(start[0]), data[start[0] : end[-1]].tobytes()
        first, last = (start - base).tolist(), (end - base).tolist()
        n = len(first)
        right, left = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = [(-score[i], i, last[i + 1]) for i in np.flatnonzero(score[:-1] > NONE).tolist()]
        heapq.heapify(pairs)
        while pairs:
            _, i, stop = heapq.heappop(pairs)
            k = right[i]
            # A pair is out of date once either of its symbols has merged with another.
            if k == n or last[k] != stop or first[i] < 0:
                continue
            last[i], first[k], right[i] = stop, -1, right[k]
            if right[k] < n:
                left[right[k]] = i
            for a in (left[i], i):
                b = right[a] if a >= 0 else n
                if b < n and last[b] - first[a] <= LONGEST:
                    best = self.piece_scores.get(text[first[a] : last[b]])
                    if best is not None:
                        heapq.heappush(pairs, (-best, a, last[b]))
        kept = [i for i in range(n) if first[i] >= 0]
        return np.array([first[i] for i in kept]) + base, np.array([last[i] for i in kept]) + base

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): text i has ids[offsets[i]:offsets[i + 1]]."""
        words = [self.WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > self.LIMIT:
            self._forget()
        fresh = list(set().union(*words) - self.known.keys())
        if fresh:
            self._learn(fresh)
        sizes = np.array([len(w) for w in words], np.int64)
        index = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        self.hits += np.bincount(index, minlength=len(self.hits)).astype(np.int32)
        ids, counts = _gather(self.tokens, self.ends[index], self.ends[index + 1] - self.ends[index])
        word_offsets = np.append(0, np.cumsum(counts))
        return ids, word_offsets[np.append(0, np.cumsum(sizes))]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of the tokens that ``encode`` returns."""
        data, lengths = _gather(self.token_data, self.token_ends[ids] - self.token_lengths[ids], self.token_lengths[ids])
        ends = np.append(0, np.cumsum(lengths))[offsets]
        # The first byte of a text is the space that encoding put before it.
        return [data[a + 1 : b].tobytes().decode(errors="replace") for a, b in zip(ends[:-1], ends[1:])]


def _gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``values`` one after another, and their lengths."""
    shift = starts - (np.cumsum(counts) - counts)
    return values[np.repeat(shift, counts) + np.arange(counts.sum())], counts


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, n_tokens, tokens, restored) of ``docs``; ``restored``: decoding gave back the text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for part in _parts(batch):
                texts = part["text"].to_pylist()
                ids, offsets = encoder.encode(texts)
                missing = np.array([t is None for t in texts])
                same = [None if t is None else t == back for t, back in zip(texts, encoder.decode(ids, offsets))]
                tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32(), mask=np.append(missing, False)), pa.array(ids))
                counts = pa.array(np.diff(offsets), pa.int64(), mask=missing)
                yield pa.RecordBatch.from_arrays([part["doc_id"], counts, tokens, pa.array(same, pa.bool_())],
                                                 names=["doc_id", "n_tokens", "tokens", "restored"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, tokens array<int>, restored boolean")


def _parts(batch: pa.RecordBatch, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of about ``size`` bytes of text, one row at least."""
    lengths = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in batch["text"]])
    group = np.cumsum(lengths) // size
    cuts = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(lengths)) if len(lengths) else []
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(a, b - a)


def tokenized_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Tokens of every document; ``model`` defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    return encode_texts(read_table(spark, data_dir, "documents"), read_vocabulary(_model_path(model)))


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' ids and tokens."""
    return encode_texts(docs, read_vocabulary(_model_path(None)))


def _model_path(model: str | None) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
