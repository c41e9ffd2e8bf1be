"""Secrets in texts: known shapes, and credential values that are costly to guess.

Assignments, access keys and long hexadecimal strings are found by their shape.  A value
in a credential's place (after "password:", "login =" and the like) counts as a
secret when guessing it is costly.  Its cost is the cheapest way to build it from common words,
dates, repeated characters, keyboard walks and random characters, found by
dynamic programming over its positions.  Words are ranked by public vocabularies.  So "password: admin2019" is left alone and
"pwd: vR7!kq2Z" is not.

Defined results: a null text counts as empty; an empty text has no spans; spans of different
kinds may overlap; repeated rows each get their own result; an empty table gives an empty one.
"""

from __future__ import annotations

import base64
import json
import math
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickwise.llm.common import read_table
from clickwise.llm.spans import Span, digest, joined

KINDS = ("assign", "access", "hex", "password")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12

CONTEXT = re.compile(
    r"""(?ai:(?:password|passwd|passphrase|passcode|pwd|secret|token|credentials?|login|api_?key))["']?\x20*[:=]\x20*["']?([^\s"'<>,;]{6,})""")
# Values that take fewer guesses than ten to this power are placeholders or no secrets.
MIN_GUESSES = 9.0

# Words that people put into passwords, most common first.  Those of the word lists follow them.
COMMON_WORDS = (
    "password pass admin welcome login letmein monkey dragon master love secret test user guest root default change me "
    "changeme example sample your my here token key value none null true false hello football baseball sunshine princess "
    "shadow summer winter spring autumn january february march april may june july august september october november december"
).split()
# Public vocabularies that hold whole words, frequent ones first: English in lower case, and many languages.
WORD_END_FILE, MANY_LANGUAGES_FILE = "word_bpe_49k.json", "byte_bpe_multi_50k.tiktoken"
SHORTEST_WORD = 3
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_NEXT_KEYS = {a + b for row in KEY_ROWS for r in (row, row[::-1]) for a, b in zip(r, r[1:])}
_PLAIN = str.maketrans("@4310$5", "aaeioss")
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:(?:19|20)?\d\d)")
DATE_LENGTHS = range(4, 11)
# Guesses, as powers of ten: joining a further pattern, capitals in a word, swapped characters in it, a date, a separator.
JOIN, CAPITALS, SWAPPED, DATE, SEPARATOR = 0.3, 0.5, 0.7, math.log10(366 * 120), math.log10(5)


def read_words(folder: str) -> dict[str, float]:
    """What each common word costs to guess: its rank, as a power of ten.  ``folder`` holds the public vocabularies."""
    with open(os.path.join(folder, WORD_END_FILE), encoding="utf-8") as file:
        places = json.load(file)["model"]["vocab"]
    english = [t.removesuffix("</w>") for t in sorted(places, key=places.get) if t.endswith("</w>")]
    with open(os.path.join(folder, MANY_LANGUAGES_FILE), "rb") as file:
        tokens = [base64.b64decode(line.split()[0]) for line in file if line.strip()]
    many = [t[1:].decode(errors="replace").lower() for t in tokens if t.startswith(b" ")]
    costs: dict[str, float] = {word: math.log10(rank) for rank, word in enumerate(COMMON_WORDS, 1)}
    for words in (english, many):
        words = dict.fromkeys(w for w in words if len(w) >= SHORTEST_WORD and w.isalpha())
        for rank, word in enumerate(words, len(COMMON_WORDS) + 1):
            costs[word] = min(costs.get(word, math.inf), math.log10(rank))
    return costs


class GuessCosts:
    """Guesses that values take, as powers of ten, given the costs of words."""

    def __init__(self, words: dict[str, float]):
        self.words = words
        self.longest = max(map(len, words), default=0)

    def cost(self, value: str, enough: float = math.inf) -> float:
        """The cheapest way to split ``value`` into words, dates, repeats, keyboard walks and random characters.

        Repeats and walks may have any length.  Stops once no way costs less than ``enough``.
        """
        kinds = [any(map(test, value)) for test in (str.islower, str.isupper, str.isdigit)]
        random = math.log10(max(10, sum(n for n, has in zip((26, 26, 10), kinds) if has) + 33 * (not value.isalnum())))
        # Some capitals have two small characters; places must not move.
        lower = "".join(c.lower()[0] for c in value)
        plain = lower.translate(_PLAIN)
        best = [0.0]
        # Where the current repeat and the current walk may begin, and whether the last place was reached by them.
        begins: list[list[int]] = [[], []]
        reached = [False, False]
        for end in range(1, len(value) + 1):
            last = end - 1
            cost = best[last] + (min(random, SEPARATOR) if value[last] in "-_./:" else random)
            for start in range(max(0, end - self.longest), last):
                word = self.words.get(lower[start:end])
                if word is None:
                    word = self.words.get(plain[start:end], math.inf) + SWAPPED
                if best[start] + JOIN + word < cost:
                    cost = min(cost, best[start] + JOIN + word + CAPITALS * (lower[start:end] != value[start:end]))
            if value[last].isdigit():
                cost = min([cost] + [best[end - n] + JOIN + DATE for n in DATE_LENGTHS if n <= end and _DATE.fullmatch(value, end - n, end)])
            runs = []
            for k, (goes_on, choices) in enumerate((
                    (last > 0 and value[last - 1] == value[last], 95), (last > 0 and lower[last - 1 : end] in _NEXT_KEYS, 72))):
                if not goes_on:
                    begins[k] = [last]
                elif not reached[k]:
                    begins[k].append(last)
                runs.append(min([best[b] + JOIN + math.log10(choices * (end - b)) for b in begins[k] if end - b >= 3], default=math.inf))
            best.append(min(cost, *runs))
            reached = [run == best[end] for run in runs]
            if min(best[-max(self.longest, DATE_LENGTHS[-1]) :]) >= enough and all(best[b] >= enough for run in begins for b in run):
                break
        return best[-1]


def base_spans(text: str) -> list[Span]:
    """Assignments, access keys and hexadecimal strings."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def costly_values(text: str, costs: GuessCosts) -> list[Span]:
    """Values in a credential's place that are costly to guess."""
    return [(m.start(1), 3, m.end(1)) for m in CONTEXT.finditer(text) if costs.cost(m[1], MIN_GUESSES) >= MIN_GUESSES]


def _scan(batches: Iterator[pa.RecordBatch], costs: GuessCosts) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            text = text.as_py() or ""
            base = base_spans(text)
            counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
            rows.append((*counts, digest(base, KINDS), joined(base + costly_values(text, costs), KINDS)))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()] * 2)] if rows else []
        if rows:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def find_secrets(docs: DataFrame, words: dict[str, float]) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) for each row of ``docs`` (doc_id, text).

    ``words`` are those of ``read_words``, some ten thousands.
    """
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    shared = docs.sparkSession.sparkContext.broadcast(words)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _scan(batches, GuessCosts(shared.value)), schema)


def document_secrets(spark: SparkSession, data_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Secrets of every document; ``vocabularies`` is the folder of the word lists, by default ``TOKENIZER_DIR``."""
    return find_secrets(read_table(spark, data_dir, "documents"), read_words(vocabularies or os.environ["TOKENIZER_DIR"]))
