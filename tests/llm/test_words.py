"""Spelling variants, shingle groups and source divergence against plain versions, on made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quillcast.llm import setsketch_dedup, spelling
from quillcast.llm.divergence import merged_stripes, source_divergence
from quillcast.llm.jobs import reference_sql
from quillcast.llm.setsketch_dedup import group_by_shingles
from quillcast.llm.spelling import near_words, spelling_variants
from tests.compare import assert_same, duck

# Columns with names that the operators use themselves.
DOCS = "doc_id long, text string, lang string, source string, set string, word string, n string, `group` string"


def _docs(spark, rows):
    return spark.createDataFrame([(*(row + (None,) * 4)[:4], "s", "w", "n", "g") for row in rows], DOCS)


def _one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("group_words", [spelling.GROUP_WORDS, 7])
def test_near_words_match_a_comparison_of_all_pairs(spark, group_words):
    draw = random.Random(4)
    words = {"a", "b", "ab", "ba", "aaaaaaaa", "aaaaaaa", "aaaaaaaaa", "ÿÿÿÿÿÿÿ", "ÿÿÿÿÿÿ", "字字字字", "字字字", "z" * 5000, "z" * 5001}
    for _ in range(60):
        word = "".join(draw.choices("abé", k=draw.randint(2, 9)))
        at = draw.randrange(len(word))
        words |= {word, word[:at] + word[at + 1 :] or "a", word[:at] + "c" + word[at:], word[:at] + "c" + word[at + 1 :]}
    n = {w: draw.choice([2, 5, 5, 90]) for w in words}
    found = near_words(spark.createDataFrame(list(n.items()), "word string, n long"), group_words).collect()
    expected = {}
    for w in n:
        if near := [v for v in n if _one_edit(w, v)]:
            form = min(near, key=lambda v: (-n[v], v))
            expected[w] = (len(near), form, n[form])
    assert {r.word: tuple(r[1:]) for r in found} == expected and len(found) == len(expected)


def test_variants_lead_to_the_last_form(spark):
    texts = ["Lantern " * 400, "lantarn LANTERN; " * 30, "lantarns " * 3, "lantarnß? lantarnß!", "short " * 9, None, "", "once-only"]
    found = spelling_variants(_docs(spark, [(i, t) for i, t in enumerate(texts)]))
    assert {r.word: tuple(r[1:]) for r in found.collect()} == {
        "lantern": (None, "lantern", 430, 1, None),
        "lantarn": ("lantern", "lantern", 30, 3, 430),
        "lantarns": ("lantarn", "lantern", 3, 2, 30),
        "lantarnß": ("lantarn", "lantern", 2, 2, 30),
    }
    assert spelling_variants(_docs(spark, [(1, "x")]).limit(0)).count() == 0


def _groups(docs: dict[int, str | None], percent: int) -> dict[int, tuple]:
    sets = {}
    for i, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in docs}
    for _ in docs:
        for a in docs:
            for b in docs:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i], root[i] == i) for i in docs}


@pytest.mark.parametrize("block_rows", [setsketch_dedup.BLOCK_ROWS, 9])
def test_shingle_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(setsketch_dedup, "BLOCK_ROWS", block_rows)
    draw = random.Random(8)
    bases = [[f"w{draw.randrange(999)}" for _ in range(n)] for n in (6, 60, 300)]
    docs = {0: None, 1: "", 2: " \n\t", 3: "One two", 4: "one  TWO", 5: "one two three", 6: "x " * 3000, 7: "x x x x x"}
    for i in range(8, 68):  # copies with more and more changed words
        words = list(bases[i % 3])
        for _ in range(draw.randrange(5)):
            words[draw.randrange(len(words))] = f"new{i}"
        docs[i] = " ".join(words)
    found = group_by_shingles(_docs(spark, list(docs.items())))
    rows = {r.doc_id: tuple(r[1:]) for r in found.collect()}
    expected = _groups(docs, 85)
    assert rows == expected
    assert sum(not kept for _, _, kept in expected.values()) > 20


def test_shingle_groups_of_rows_without_or_with_repeated_ids(spark):
    text = "one two three four five six"
    docs = _docs(spark, [(None, text), (None, text), (9, text), (9, text), (5, "other"), (5, text + " "), (None, "alone"), (None, None)])
    found = Counter(tuple(r) for r in group_by_shingles(docs).collect())
    assert found == Counter({
        (None, 2, 5, None): 2, (9, 2, 5, False): 2, (5, 2, 5, True): 1, (5, 1, 5, True): 1, (None, 1, None, None): 1, (None, 0, None, None): 1,
    })
    assert group_by_shingles(docs.limit(0)).count() == 0


def test_bands_and_likely_sets_are_stored_without_digests(spark, monkeypatch):
    kinds, stored = {}, setsketch_dedup.stored

    def noted(df, name):
        kinds[name] = [kind for _, kind in df.dtypes]
        return stored(df, name)

    monkeypatch.setattr(setsketch_dedup, "stored", noted)
    group_by_shingles(_docs(spark, [(1, "one two"), (2, "One two"), (3, "three")]))
    assert "binary" in kinds["setsketch-sets"]
    assert "binary" not in kinds["setsketch-bands"] + kinds["setsketch-likely"]


def test_further_copies_of_a_text_stay_out_of_the_join(spark):
    docs = spark.createDataFrame([*((i, 7, "copy") for i in range(300)), (None, 7, "copy"), (None, None, None)], "id long, key long, text string")
    wanted = docs.where("id = 5 or id is null and key = 7").select("id", "key")
    found = setsketch_dedup._perhaps_wanted(docs, wanted).select("id", "key", "text").collect()
    assert {tuple(r) for r in found} == {(5, 7, "copy"), (None, 7, "copy")} and len(found) == 2


def test_sketching_holds_no_more_memory_with_more_words():
    held = []

    def batches():
        for at in range(0, 200_000, 20_000):
            held.append(tracemalloc.get_traced_memory()[0])
            yield pa.record_batch({"id": [at], "key": [at], "text": [" ".join(f"word{i}" for i in range(at, at + 20_000))]})

    tracemalloc.start()
    sizes = [found["size"][0].as_py() for found in setsketch_dedup._sketched(batches(), 5)]
    tracemalloc.stop()
    assert sizes == [19_996] * 10
    assert held[-1] - held[1] < 1_000_000


def test_sketches_merge_and_estimate_similarity():
    draw = np.random.default_rng(3)
    values = draw.integers(0, 2**63, 6000).astype(np.uint64)
    estimates = []
    for at in range(40):
        a, b = values[at * 50 : at * 50 + 2000], values[at * 50 + 500 : at * 50 + 2700]  # 1500 in common of 2700
        x, y = setsketch_dedup.registers(a), setsketch_dedup.registers(b)
        assert (np.maximum(x, y) == setsketch_dedup.registers(np.union1d(a, b))).all()
        counts = [np.array([(x > y).sum()]), np.array([(x < y).sum()])]
        estimates.append(setsketch_dedup.likely_similarity(*counts, np.array([2000]), np.array([2200]))[0])
    assert abs(np.mean(estimates) - 1500 / 2700) < 0.03


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_source_divergence_matches_its_sql(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    assert_same(source_divergence(docs), duck(f"{data_root}/{folder}"), reference_sql("source_divergence"), ["lang", "source", "part", "item"])


def test_source_divergence_of_odd_documents(spark):
    docs = _docs(spark, [(1, None, None, None), (2, "", None, "x"), (3, "Ab ab 1ÄB", "de", "y"), (3, "Ab ab 1ÄB", "de", "y"), (4, "b " * 50_000, "de", "z")])
    rows = source_divergence(docs, min_docs=1).collect()
    assert {(r.lang, r.source, r.part, r.item) for r in rows} == {
        ("", "", "pair", "x"), ("", "x", "pair", ""), ("de", "y", "pair", "z"), ("de", "z", "pair", "y"),
        ("de", "y", "term", "ab"), ("de", "y", "term", "Äb"), ("de", "z", "term", "b"),
    }
    assert source_divergence(docs.limit(0)).count() == 0


def test_stripes_do_not_depend_on_how_often_tasks_hand_them_on(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    whole, parts = (merged_stripes(docs, n).select("lang", "term", "docs", F.array_sort("sources").alias("s")) for n in (10**9, 50))
    assert whole.exceptAll(parts).isEmpty() and whole.count() == parts.count()
    held = defaultdict(int)
    for r in docs.collect():
        for term in set(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text))):
            held[r.lang, term] += 1
    assert {(r.lang, r.term): r.docs for r in whole.collect()} == held
