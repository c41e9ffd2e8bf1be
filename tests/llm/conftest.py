"""Small made-up documents, with the odd rows that real tables hold."""

import os
import random

import pytest

# Worker processes import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_words int"


def made_up_rows():
    """Random words, with exact and near copies, shared passages, nulls, empty and long texts and repeated rows."""
    pick = random.Random(7)
    words = ["the", "of", "and"] * 6 + ["".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(300)]
    passage = " ".join(pick.choices(words, k=30))
    texts = []
    for i in range(60):
        lines = [" ".join(pick.choices(words, k=pick.randint(5, 40))) for _ in range(pick.randint(1, 6))]
        texts.append("\n".join(lines + [passage] * (i % 5 == 0)))
    texts += texts[:5] + [t + " tail" for t in texts[5:15]] + [t.upper() for t in texts[15:18]]
    texts += [None, "", " \n\t", "one", "one", "three short words", "\x00 é 🙂  x", "spam eggs ham " * 50, " ".join(pick.choices(words, k=20_000))]
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    rows += [rows[2], (rows[7][0], "another text under an id that is taken " * 3), (None, texts[3])]
    return [(i, t, None if k % 9 == 0 else "en", None if k % 7 == 0 else f"s{k % 2}", k, "own", k) for k, (i, t) in enumerate(rows)]


@pytest.fixture(scope="session")
def rows():
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
