"""Personal data in texts: known shapes, extended by a skip-chain random field.

Email and network addresses, card and phone numbers are found by their shape.  What the
shapes miss, such as a number written twice in a row, is labelled by a conditional random field
over the words that hold a digit or an at sign.  Neighbouring words are linked, and
all words of the same letters and digits in a document are linked to one node of their own, so that a label
reaches each mention however far apart they stand.  Loopy belief propagation runs until the labels settle.

The field learns from the shapes themselves, on at most ``TRAIN_DOCS`` documents:
a softmax regression gives the potentials of single words, and label pairs of
linked words give those of links.

Defined results: a null text counts as empty; an empty text has no spans; found words never
overlap the known shapes; repeated rows each get their own result; an empty table gives an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.common import read_table
from clickwise.llm.spans import Span, digest, joined

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

TRAIN_DOCS = 4_000
MIN_PROBABILITY = 0.9
# Message passing ends when no message changes by more than this, or after so many passes if some keep swinging.
SETTLED = 1e-3
MAX_PASSES = 1_000
_SIGN = re.compile(r"[0-9@]")
_GAP = re.compile(r"[\x20\x09-\x0D]")
_EDGE = re.compile(r"^[^A-Za-z0-9+]+|[^A-Za-z0-9]+$")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Searches outwards from each at sign, so that long words take no longer."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        while domain and start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            yield start, 0, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[Span]:
    """Addresses and numbers of a known shape."""
    found = list(_emails(text))
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() < 40 else ""
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return found


def candidates(text: str) -> list[tuple[int, int]]:
    """Words that hold a digit or an at sign, without the punctuation around them."""
    found, place = [], 0
    while sign := _SIGN.search(text, place):
        start = sign.start()
        while start > place and not _GAP.match(text, start - 1):
            start -= 1
        gap = _GAP.search(text, sign.end())
        place = gap.start() if gap else len(text)
        word = text[start:place]
        lead = _EDGE.match(word)
        start += lead.end() if lead and lead.start() == 0 and not word[0].isalnum() and word[0] != "+" else 0
        end = start + len(re.sub(r"[^A-Za-z0-9]+$", "", text[start:place]))
        if start < end:
            found.append((start, end))
    return found


def features(word: str) -> list[float]:
    """What a word looks like."""
    digits = "".join(DIGIT.findall(word))
    n, letters = len(digits), sum(map(str.isalpha, word))
    return [1.0, n <= 3, 4 <= n <= 7, 8 <= n <= 13, 14 <= n <= 19, n > 19, 14 <= n <= 19 and not letters and passes_luhn(digits),
            "@" in word, "@" in word and "." in word.partition("@")[2], word.count(".") == 3 and not letters, word[0] == "+",
            letters > 0, letters > n, "-" in word]


@dataclass(frozen=True)
class Field:
    """Log potentials: of a word's label by feature, and of the labels of neighbours and of like words."""

    single: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


@dataclass
class Graph:
    """The candidate words of some texts with their links."""

    spans: list[tuple[int, int, int]]
    features: np.ndarray
    labels: np.ndarray
    chain: np.ndarray
    # Numbers of the words' characters: equal for all mentions in a text.
    word: np.ndarray

    def repeats(self) -> np.ndarray:
        """Pairs of each word and its next mention."""
        order = np.argsort(self.word, kind="stable")
        pairs = np.stack([order[:-1], order[1:]], 1)
        return pairs[self.word[pairs[:, 0]] == self.word[pairs[:, 1]]]

    def mentions(self) -> np.ndarray:
        """Pairs of a word that is repeated and the node of all its mentions; these nodes follow the words."""
        counts = np.bincount(self.word, minlength=1)
        member = np.flatnonzero(counts[self.word] > 1)
        hub = np.cumsum(counts > 1) - 1
        return np.stack([member, len(self.word) + hub[self.word[member]]], 1)


def build_graph(texts: list[str], bases: list[list[Span]]) -> Graph:
    """Label 0 is none; words inside a known shape have its kind plus 1."""
    spans, rows, labels, chain, numbers = [], [], [], [], []
    n_words = 0
    for number, (text, base) in enumerate(zip(texts, bases)):
        met: dict[str, int] = {}
        ordered, k, previous = sorted(base), 0, None
        for start, end in candidates(text):
            node = len(spans)
            while k < len(ordered) and ordered[k][2] <= start:
                k += 1
            inside = k < len(ordered) and ordered[k][0] < end
            word = text[start:end]
            key = re.sub(r"[^0-9a-z@]", "", word.lower())
            spans.append((number, start, end))
            rows.append(features(word))
            labels.append(ordered[k][1] + 1 if inside else 0)
            if previous is not None:
                chain.append((previous, node))
            numbers.append(n_words + met.setdefault(key, len(met)))
            previous = node
        n_words += len(met)
    return Graph(spans, np.array(rows, float).reshape(-1, len(features("0"))), np.array(labels, int),
                 np.array(chain, int).reshape(-1, 2), np.array(numbers, int))


def _pair_potential(labels: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How much more often linked words have two labels than chance would."""
    n = len(KINDS) + 1
    counts = np.full((n, n), 0.5) + 2 * np.eye(n)
    np.add.at(counts, (labels[edges[:, 0]], labels[edges[:, 1]]), 1)
    counts = (counts + counts.T) / counts.sum() / 2
    share = counts.sum(1)
    return np.clip(np.log(counts / np.outer(share, share)), -3, 3)


def _half(pair: np.ndarray) -> np.ndarray:
    """Potentials of a link, two of which in a row act like one with the potentials ``pair``."""
    values, vectors = np.linalg.eigh(np.exp(pair))
    return np.log(np.maximum((vectors * np.sqrt(np.maximum(values, 0))) @ vectors.T, 1e-3))


def fit_field(texts: list[str]) -> Field:
    """Learn the potentials from texts whose known shapes serve as labels."""
    graph = build_graph(texts, [base_spans(t) for t in texts])
    n = len(KINDS) + 1
    weights = np.zeros((len(features("0")), n))
    target = np.eye(n)[graph.labels]
    for _ in range(400 if len(target) else 0):
        scores = graph.features @ weights
        p = np.exp(scores - scores.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        weights -= 2.0 * (graph.features.T @ (p - target) / len(target) + 1e-4 * weights)
    return Field(weights, _pair_potential(graph.labels, graph.chain), _pair_potential(graph.labels, graph.repeats()))


def marginals(graph: Graph, field: Field) -> np.ndarray:
    """Probabilities of each word's labels, by loopy belief propagation; known shapes are given."""
    single = graph.features @ field.single
    known = graph.labels > 0
    single[known] = np.where(np.eye(single.shape[1])[graph.labels[known]] > 0, 0.0, -20.0)
    mentions = graph.mentions()
    single = np.concatenate([single, np.zeros((len(np.unique(mentions[:, 1])), single.shape[1]))])
    edges = np.concatenate([graph.chain, mentions])
    pair = np.concatenate([np.broadcast_to(p, (len(e), *p.shape)) for p, e in ((field.chain, graph.chain), (_half(field.skip), mentions))])
    source, sink = np.concatenate([edges, edges[:, ::-1]]).T
    pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), -len(edges))
    messages = np.zeros((len(source), single.shape[1]))
    belief = single.copy()
    for _ in range(MAX_PASSES):
        outgoing = (belief[source] - messages[back])[:, :, None] + pair
        top = outgoing.max(1, keepdims=True)
        fresh = np.log(np.exp(outgoing - top).sum(1)) + top[:, 0]
        change = 0.5 * (fresh - fresh.max(1, keepdims=True) - messages)
        messages = messages + change
        belief = single.copy()
        np.add.at(belief, sink, messages)
        if np.abs(change).max(initial=0) < SETTLED:
            break
    belief = belief[: len(graph.spans)]
    p = np.exp(belief - belief.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def _scanner(field: Field):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = [t or "" for t in batch["text"].to_pylist()]
            bases = [base_spans(t) for t in texts]
            everything = [list(b) for b in bases]
            graph = build_graph(texts, bases)
            if graph.spans:
                p = marginals(graph, field)
                for i in np.flatnonzero((graph.labels == 0) & (p[:, 1:].max(1) >= MIN_PROBABILITY)):
                    number, start, end = graph.spans[i]
                    everything[number].append((start, int(p[i, 1:].argmax()), end))
            counts = [pa.array([sum(kind == k for _, kind, _ in b) for b in bases], pa.int64()) for k in range(4)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *counts, pa.array([digest(b, KINDS) for b in bases]), pa.array([joined(s, KINDS) for s in everything])],
                names=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return run


def find_personal_data(docs: DataFrame, train_docs: int = TRAIN_DOCS) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) for each row of ``docs`` (doc_id, text)."""
    # The sample holds the lines with a digit or an at sign, of documents picked by a hash.
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[0-9@]"))
    sample = docs.select("doc_id", lines.alias("lines")).filter(F.size("lines") > 0)
    picked = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_docs)
    field = fit_field(["\n".join(r["lines"]) for r in picked.select("lines").toLocalIterator()])
    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(_scanner(field), schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
