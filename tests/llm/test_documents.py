"""Operators on documents against plain versions written out here."""

import hashlib
import re
import zlib
from collections import Counter

import pyarrow as pa

from clickwise.llm import line_dedup, near_dedup, quality_rules, repeated_text, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def result(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_quality_counts_match_a_plain_count(docs, rows, no_docs):
    def plain(text):
        text = text or ""
        words = WORD.findall(text)
        grams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts, covered = Counter(grams), set()
        for i, gram in enumerate(grams):
            if counts[gram] > 1:
                covered.update(range(i, i + 8))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)

    got = quality_rules.judge(docs)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert result(got, *columns) == Counter((r[0], *plain(r[1])) for r in rows)
    assert not got.filter("kept and base_failed").count()
    assert quality_rules.judge(no_docs).count() == 0
    assert quality_rules.keep_good(docs.sparkSession, docs, "").columns == docs.columns


def test_symbols_and_missing_stop_words_fail(spark):
    clean = "the cat of the house and the dog " * 3 + "one two three four five six seven eight nine ten"
    texts = [clean, " ".join(f"w{i}***" for i in range(50)), " ".join(f"w{i}" for i in range(50))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["failed_rules"] for r in quality_rules.judge(docs).collect()}
    assert got == {0: [], 1: ["symbol_ratio", "stop_word_ratio"], 2: ["stop_word_ratio"]}


def test_boilerplate_goes_from_its_own_host_only(spark, docs, no_docs):
    pages = [(i, f"menu\nbody {i}\n\n", "a" if i < 20 else None) for i in range(30)] + [(30, "menu\nx", "b"), (31, None, "a")]
    pages = spark.createDataFrame(pages, "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_boilerplate(spark, pages, "").collect()}
    assert got == {i: f"body {i}\n\n" for i in range(30)} | {30: "menu\nx", 31: None}
    assert line_dedup.without_boilerplate(spark, no_docs, "").count() == 0
    assert line_dedup.without_boilerplate(spark, docs, "").columns == docs.columns


def test_copies_of_a_page_do_not_turn_its_lines_into_boilerplate(spark):
    own = [f"menu\nfirst line of page {i}\nsecond line of page {i}" for i in range(20)]
    copies = ["menu\na line that was copied\nanother line that was copied"] * 15
    edited = [f"menu\na long line that all edited copies hold\nedit {i}" for i in range(15)]
    texts = own + copies + edited
    pages = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_boilerplate(spark, pages, "").collect()}
    assert got == {i: t if t in edited else t.removeprefix("menu\n") for i, t in enumerate(texts)}


def test_small_hosts_lose_their_boilerplate_too(spark):
    sizes = {"a": 4, "b": 40, "c": 400}
    texts = [(f"{host}{i}", f"first line of page {i}\nsecond line of page {i}", host, i % 12 == 0 or n == 4) for host, n in sizes.items() for i in range(n)]
    pages = spark.createDataFrame([(k, t + "\nmenu" * menu, host) for k, t, host, menu in texts], "doc_id string, text string, source string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_boilerplate(spark, pages, "").collect()}
    assert got == {k: t for k, t, _, _ in texts}


def test_near_duplicates_match_all_pairs(docs, rows, no_docs):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    known = [(r[0], shingles(r[1])) for r in rows]
    group = list(range(len(known)))
    for i, (a, x) in enumerate(known):
        for j, (b, y) in enumerate(known[:i]):
            if x and y and None not in (a, b) and (a == b or 100 * len(x & y) >= 85 * len(x | y)):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(known[k][0] for k in range(len(known)) if group[k] == g and known[k][0] is not None) for g in set(group)
             if any(known[k][0] is not None for k in range(len(known)) if group[k] == g)}
    want = Counter((a, len(x), least[group[i]]) for i, (a, x) in enumerate(known) if a is not None)
    got = near_dedup.near_duplicates(docs)
    assert result(got.filter("doc_id is not null"), "doc_id", "n_shingles", "component_id") == want
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_texts_link_that_resemble_no_hub_of_their_bucket(spark, monkeypatch):
    sketches = near_dedup._sketches

    def in_one_bucket(batches):
        for batch in sketches(batches):
            yield batch.set_column(3, "bands", pa.array([[0]] * batch.num_rows, pa.list_(pa.int64())))

    monkeypatch.setattr(near_dedup, "_sketches", in_one_bucket)
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    texts = [" ".join(f"w{k // 2 * 2 if k > 9 else k}x{i}" for i in range(100)) + f" end{k}" for k in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {k: k // 2 * 2 if k > 9 else k for k in range(30)}


def test_buckets_with_the_same_documents_are_compared_once(spark, monkeypatch):
    def rows_met(percent):
        return lambda batches: (pa.RecordBatch.from_arrays([b["node"], b["node"]], names=["a", "b"]) for b in batches)

    monkeypatch.setattr(near_dedup, "_block_links", rows_met)
    sets = spark.createDataFrame([(node, b"12345678") for node in range(6)], "node long, elements binary")
    members = spark.createDataFrame([(band, 0, node, node, 1) for band in range(5) for node in range(6)],
                                    "band long, least_node long, node long, component long, size long")
    assert near_dedup._remaining_links(sets, members, 85).count() == 6


def test_a_corpus_keeps_one_of_texts_that_are_four_fifths_alike(spark):
    words = [f"w{i}" for i in range(104)]
    # 100 runs of five words; the other text has 90 of them and 10 of its own, so 90 of 110 are shared.
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:94] + [f"v{i}" for i in range(10)]))], "doc_id long, text string")
    assert {r["component_id"] for r in near_dedup.near_duplicates(docs).collect()} == {1, 2}
    assert [r["doc_id"] for r in near_dedup.one_per_component(spark, docs, "").collect()] == [1]


def test_repeated_passages_match_a_plain_search(docs, rows, no_docs):
    texts = [(-1 if r[0] is None else r[0], (r[1] or "").encode()) for r in rows]
    first = {}
    for doc_id, text in texts:
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(first.get(text[i : i + 50], 10**9), doc_id)
    want = Counter()
    for doc_id, text in texts:
        gone = set()
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < doc_id:
                gone.update(range(i, i + 50))
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        want[doc_id, len(text), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()] += 1
    got = repeated_text.remove_repeats(docs).na.fill({"doc_id": -1})
    assert result(got, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == want
    assert repeated_text.remove_repeats(no_docs).count() == 0


def test_shards_are_even_gapless_and_keep_equal_texts_together(docs, rows, no_docs):
    got = sharding.assign_shards(docs.filter("length(text) < 9000 or text is null"), shards=4).collect()
    rows = [r for r in rows if len(r[1] or "") < 9000]
    want = Counter((r[0], len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == want
    for shard in range(4):
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in got)))
    shards_of = {}
    for r in got:
        shards_of.setdefault(r["text_crc32"], set()).add(r["shard"])
    assert all(len(s) == 1 for s in shards_of.values())
    loads = [sum(r["size"] for r in got if r["shard"] == s) for s in range(4)]
    assert max(loads) - min(loads) < 0.05 * sum(loads)
    assert sharding.assign_shards(no_docs).count() == 0
