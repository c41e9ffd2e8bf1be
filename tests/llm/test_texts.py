"""Tokens, secrets, personal data, vectors and mixing."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from clickwise.llm import mixing, personal_data, pieces, secrets_scan, vector_dedup

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


def test_tokens_equal_the_model_and_give_back_the_text(docs, rows, no_docs):
    got = pieces.encode_texts(docs, pieces.read_vocabulary(MODEL)).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    want = Counter((r[0], None if r[1] is None else tuple(model.encode(r[1]))) for r in rows)
    assert Counter((r["doc_id"], None if r["tokens"] is None else tuple(r["tokens"])) for r in got) == want
    assert all(r["restored"] for r in got if r["tokens"] is not None)
    assert pieces.encode_texts(no_docs, pieces.read_vocabulary(MODEL)).count() == 0


def test_tokens_of_very_long_words():
    pick = random.Random(4)
    texts = ["".join(pick.choices(letters, k=n)) for letters, n in (("abcdeinrst", 30_000), ("ab", 3_000), ("a", 5_000), ("éa日", 2_000), ("=-_", 4_000))]
    encoder = pieces.Encoder(pieces.read_vocabulary(MODEL))
    ids, offsets = encoder.encode(texts + ["short"])
    want = sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(texts + ["short"])
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == want


def test_tokens_of_odd_strings():
    pick = random.Random(3)
    texts = ["", " ", "\n\n", "a" * 700, " " * 90, "a\x00b", "日本語 東京", "x▁y"]
    texts += ["".join(pick.choices("abst  \n01é_-ing", k=pick.randint(1, 80))) for _ in range(500)]
    encoder = pieces.Encoder(pieces.read_vocabulary(MODEL))
    ids, offsets = encoder.encode(texts)
    want = sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == want
    assert encoder.decode(ids, offsets) == [t.replace("▁", " ") for t in texts]


@pytest.fixture(scope="module")
def words():
    return secrets_scan.read_words(os.environ["TOKENIZER_DIR"])


def test_secrets(spark, docs, no_docs, words):
    # Credentials made up for this test.
    texts = {1: 'é token = "9f3c0b7d5e2a8146cd"', 2: "AKIAABCDEFGHIJKLMN AKIASHORT", 3: "password: admin2019", 4: "pwd: vR7!kq2Zw", 5: None,
             6: "password=token: abcdefghijklmno"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r for r in secrets_scan.find_secrets(frame, words).collect()}
    assert got[1]["spans"] == "assign:2:29,hex:11:29,password:11:29"
    assert got[2]["spans"] == "access:0:18"
    assert got[3]["spans"] == "" and got[4]["spans"] == "password:5:14"
    assert got[5]["spans"] == "" and (got[5]["n_assign"], got[5]["n_hex"]) == (0, 0)
    assert got[6]["n_assign"] == 0
    assert secrets_scan.find_secrets(docs, words).count() == docs.count()
    assert secrets_scan.find_secrets(no_docs, words).count() == 0


def test_ordinary_values_are_no_secrets_and_random_ones_are(words):
    # Credentials made up for this test.
    costs = secrets_scan.GuessCosts(words)
    plain = ["required", "yesterday", "happiness.", "Monkey2019", "admin2019-05-01", "p@ssw0rd", "x" * 80, "qwertyuiopoiuytrewqwertyuiopoiuytrewq", "pass" + "s" * 3000, "İİİİİİİ"]
    assert [v for v in plain if secrets_scan.costly_values(f"password: {v}", costs)] == []
    random_ = ["vR7!kq2Zw", "x7Kp2mQz9", "9f3c0b7d5e2a", "a" * 90 + "vR7!kq2Zw"]
    assert [v for v in random_ if not secrets_scan.costly_values(f"password: {v}", costs)] == []


def test_guess_cost_is_the_least_of_all_splits():
    words = {"pass": 1.0, "sun": 1.5, "ass": 0.5}
    costs = secrets_scan.GuessCosts(words)

    def part(value):
        """A part taken as one pattern."""
        low, found = value.lower(), []
        plain = low.translate(str.maketrans("@4310$5", "aaeioss"))
        if len(value) > 1 and (low in words or plain in words):
            found.append((words[low] if low in words else words[plain] + 0.7) + 0.5 * (low != value))
        if len(value) >= 3 and len(set(value)) == 1:
            found.append(np.log10(95 * len(value)))
        rows = [r[::d] for r in ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm") for d in (1, -1)]
        if len(value) >= 3 and all(any(low[i : i + 2] in r for r in rows) for i in range(len(low) - 1)):
            found.append(np.log10(72 * len(value)))
        return 0.3 + min(found, default=np.inf)

    pick = random.Random(2)
    for _ in range(300):
        value = "".join(pick.choices(["pass", "Sun", "s", "s", "a", "sss", "qwe", "r", "x", "P4ss", "asd"], k=pick.randint(1, 6)))
        alphabet = 26 * any(map(str.islower, value)) + 26 * any(map(str.isupper, value)) + 10 * any(map(str.isdigit, value))
        best = [0.0]
        for end in range(1, len(value) + 1):
            best.append(min([best[-1] + np.log10(alphabet)] + [best[i] + part(value[i:end]) for i in range(end)]))
        assert abs(costs.cost(value) - best[-1]) < 1e-9, value


def test_personal_data(spark, docs, no_docs):
    # Addresses and numbers made up for this test.
    card = "4111111111111111"
    lines = [f"write to a{i}.b@mail.example.com or call +1 (555) 010-{1000 + i}, card {card} from 10.0.0.{i}, in 2019 for 12" for i in range(40)]
    frame = spark.createDataFrame([*enumerate(lines), (90, f"twice {card} {card} here"), (91, "999.1.1.1 a@b@c.org +12 34"), (92, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(frame).collect()}
    assert [got[5][c] for c in ("n_email", "n_ip", "n_card", "n_phone")] == [1, 1, 1, 1]
    assert got[90]["n_card"] == 0 and got[90]["spans"] == "card:6:22,card:23:39"
    assert [got[91][c] for c in ("n_email", "n_ip", "n_card", "n_phone")] == [1, 0, 0, 0]
    assert got[92]["spans"] == "" and "2019" not in got[5]["spans"]
    assert personal_data.find_personal_data(docs).count() == docs.count() and personal_data.find_personal_data(no_docs).count() == 0


def test_labels_reach_every_mention_of_a_word():
    # Numbers made up for this test: one mention has a known shape, and the others stand far apart.
    field = personal_data.Field(np.zeros((len(personal_data.features("0")), 5)), np.zeros((5, 5)), 3 * np.eye(5))
    words = ["4111111111111111", *(str(i) for i in range(50)), "4111-1111-1111-1111"] + [w for i in range(40) for w in (f"x{i}", "4111.1111.1111.1111")]
    text = " , ".join(words)
    graph = personal_data.build_graph([text], [[(0, 2, 16)]])
    p = personal_data.marginals(graph, field)
    like = [i for i, (_, start, end) in enumerate(graph.spans) if text[start:end].startswith("4111")]
    assert len(like) == 42 and (p[like].argmax(1) == 3).all() and (p[like, 3] > 0.8).all()
    others = np.setdiff1d(np.arange(len(p)), like)
    assert np.allclose(p[others], 0.2, atol=0.01)


def test_vectors_match_all_pairs(spark):
    random_ = np.random.default_rng(5)
    base = random_.normal(size=(40, 24))
    vectors = [*base, *(base[:20] + 0.15 * random_.normal(size=(20, 24))), *base[:5], *(2 * base[5:8])]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    rows += [(100, None), (101, []), (102, [0.0] * 24), (103, [float("nan")] * 24), (104, [None] * 24), (105, [1.0, 2.0])]
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in
           vector_dedup.vector_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = np.array([v for _, v in rows[: len(vectors)]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    reach = np.linalg.matrix_power(linked.astype(float), 16) > 0
    for i in range(len(vectors)):
        least = int(np.flatnonzero(reach[i])[0])
        assert got[i] == (linked[i].sum() - 1, least, least == i)
    assert all(got[i] == (0, i, True) for i in range(100, 106))
    assert vector_dedup.vector_components(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_mixing_meets_its_targets_and_tells_domains_apart(spark, docs, no_docs):
    pick = random.Random(1)
    signs = {"clean": "field river stone", "junk": "buy*** cheap*** now***", "toxic": "idiot clown moron"}
    rows, labels = [], []
    for i in range(400):
        domain = "clean" if i % 5 < 3 else "junk" if i % 5 == 3 else "toxic"
        words = pick.choices("abc def ghi jkl mno".split(), k=20) + pick.choices(signs[domain].split(), k=5)
        rows.append((i, " ".join(words), domain))
        if i % 2:
            labels.append((i, int(domain != "junk"), int(domain == "toxic")))
    frame = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = mixing.mixing_rates(frame, labels).collect()
    words = sum(r["n_words"] for r in got)
    for k, domain in enumerate(mixing.DOMAINS):
        assert abs(sum(r["n_words"] * r["rate"] * r["p"][k] for r in got) / words - mixing.TARGETS[domain]) < 1e-3
    held_out = [r for r in got if r["doc_id"] % 2 == 0]
    right = sum(mixing.DOMAINS[int(np.argmax(r["p"]))] == rows[r["doc_id"]][2] for r in held_out)
    assert right >= 0.95 * len(held_out)
    assert mixing.mixing_rates(docs, labels).count() == docs.count()
    assert mixing.mixing_rates(docs, labels.limit(0)).count() == docs.count()
    assert mixing.mixing_rates(no_docs, labels).count() == 0


def test_mixing_keeps_clean_text_that_exceeds_its_share(spark):
    rows = [(100, [float(k == domain) for k in range(3)]) for domain, n in enumerate((98, 1, 1)) for _ in range(n)]
    posteriors = spark.createDataFrame(rows, "n_words long, p array<double>")
    rated = posteriors.withColumn("rate", mixing.solve_rates(posteriors)).collect()
    assert all(r["rate"] > 0.999 for r in rated if r["p"][0] == 1)
    totals = [sum(r["rate"] * r["p"][k] for r in rated) for k in range(3)]
    assert all(abs(t / sum(totals) - mixing.TARGETS[d]) < 1e-3 for t, d in zip(totals, mixing.DOMAINS))
