"""Near duplicates, benchmark leaks, toxicity and their edge cases on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash

from quillcast.llm import decontamination
from quillcast.llm.components import connected_components
from quillcast.llm.decontamination import find_leaks
from quillcast.llm.simhash_dedup import fingerprint, fingerprint_links, near_duplicates, one_of_each_group
from quillcast.llm.toxicity import fit_sentences, fit_toxicity, score_toxicity

DOCS = "doc_id long, text string, block string, root string"


def _prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 7))) for _ in range(words)]


def _plain_fingerprint(text: str | None, width: int) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + width] for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "One two", "Ä B c\x0bd Ä b c", "x " * 1000, " ".join(_prose(1, 3000))])
def test_fingerprint_matches_its_definition(text):
    assert fingerprint(None if text is None else text.encode(), 3) % 2**64 == _plain_fingerprint(text, 3)


def test_components_of_chains_stars_and_repeats(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(8, 60)]
    links = spark.createDataFrame([*chain, *star, *star, (3, 3), (None, 4), (5, None)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == dict.fromkeys(range(100, 141), 100) | dict.fromkeys(range(7, 60), 7)
    assert connected_components(links.limit(0)).count() == 0


@pytest.mark.parametrize("tile_rows", [16_384, 20])
def test_no_fingerprint_within_the_radius_is_lost(spark, tile_rows):
    draw = random.Random(5)
    values = {0, 2**64 - 1}
    for _ in range(120):
        value = draw.getrandbits(64)
        values |= {value, value ^ 1 << draw.randrange(64), value ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64)}
    values |= {1 << b for b in range(64)}  # a dense group: all within two bits of each other
    signed = [(v - (v >> 63 << 64),) for v in values]
    links = fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), 2, tile_rows)
    found = {r.node: r.component for r in connected_components(links).collect()}
    group = {v: v for (v,) in signed}
    for _ in range(4):
        for (a,) in signed:
            group[a] = min(group[b] for (b,) in signed if ((a ^ b) % 2**64).bit_count() <= 2)
    assert {v: found.get(v, v) for (v,) in signed} == group


def test_groups_of_odd_documents(spark):
    long = " ".join(_prose(2, 4000))
    rows = [(9, long), (4, long + " end"), (5, None), (6, ""), (7, " "), (None, long), (8, "alone here today"), (8, "alone here today")]
    docs = spark.createDataFrame([(i, t, "b", "r") for i, t in rows], DOCS)
    groups = near_duplicates(docs, 3, 2)
    found = Counter((r.doc_id, r.component_id) for r in groups.collect())
    assert found == Counter({(9, 4): 1, (4, 4): 1, (None, 4): 1, (5, 5): 1, (6, 5): 1, (7, 5): 1, (8, 8): 2})
    kept = one_of_each_group(docs, 3, 2)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 4, 5, 8]
    assert near_duplicates(docs.limit(0), 3, 2).count() == 0


def _plain_leaks(docs: dict, items: dict) -> set:
    def runs(text):
        words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
        return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []

    out = set()
    for d, text in docs.items():
        for i, item in items.items():
            own, wanted = runs(text or ""), Counter(runs(item or ""))
            size = sum(wanted.values())
            for at in range(max(1, len(own) - size + 1)):
                window = Counter(own[at : at + size])
                common = sum((window & wanted).values())
                if common and common / (sum(window.values()) + size - common) >= 0.8:
                    out.add((d, i))
    return out


@pytest.mark.parametrize("broadcast_rows", [decontamination.BROADCAST_ROWS, 700])
def test_leaks_match_a_comparison_of_all_windows(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    items = {i: _prose(100 + i, n) for i, n in enumerate([12, 25, 40, 40, 60])}
    items[5] = ["again"] * 30  # one shingle, many times
    items[6] = ["short", "item"]
    docs = {}
    for d in range(60):
        item = list(items[d % 7])
        for _ in range(d // 14):  # more and more changed words
            item[random.Random(d).randrange(len(item))] = f"new{d}"
        if d % 5 == 4:
            item.insert(len(item) // 2, "inserted")
        docs[d] = " ".join(_prose(d, 30 * (d % 3)) + item + _prose(d + 500, 20 * (d % 2)))
    docs |= {60: None, 61: "", 62: "short item", 63: "Short, ITEM!", 64: " ".join(_prose(3, 5000) + items[3])}
    texts = {i: " ".join(w) for i, w in items.items()}
    found = find_leaks(
        spark.createDataFrame([(d, t, "b", "r") for d, t in docs.items()], DOCS),
        spark.createDataFrame([*texts.items(), (7, None), (8, "")], "item_id long, text string"),
    )
    rows = found.collect()
    expected = _plain_leaks(docs, texts)
    assert len(expected) > 20
    assert {(r.doc_id, r.item_id) for r in rows} == expected
    assert {r.doc_id: r.first_word for r in rows}[64] == 5000


# Invented insults and neutral words, made up for these tests.
BAD, GOOD = ["grubnik", "snorfle", "blatherpate"], _prose(11, 300)


def _talk(seed: int, bad: str | None) -> str:
    draw = random.Random(seed)
    sentences = [" ".join(draw.choices(GOOD, k=8)) for _ in range(draw.randint(1, 40))]
    if bad:
        sentences[draw.randrange(len(sentences))] += f" {bad} {draw.choice(GOOD)}"
    return ". ".join(sentences)


def test_toxicity_is_learnt_and_located(spark):
    texts = [_talk(i, BAD[i // 2 % 3] if i % 2 else None) for i in range(600)]
    model = fit_sentences(texts[:400], [i % 2 for i in range(400)])
    right = sum((model.score(t)[0] >= 0.7) == bool(i % 2) for i, t in enumerate(texts[400:]))
    assert right >= 196
    text = "All is well. You grubnik! Good day"
    score, found = model.score(text)
    assert score > 0.7
    assert [text[a:b] for a, b, _ in found] == [" You grubnik"]

    rows = [(1, text), (2, None), (3, ""), (4, "well. " * 5000), (4, "well. " * 5000)]
    scored = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.toxicity.score >= 0.7 for r in scored] == [True, False, False, False, False]
    assert all(0 <= r.toxicity.score <= 1 for r in scored)


def test_toxicity_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    assert model.score("a b")[0] < 0.01
    assert fit_toxicity(docs.limit(0), labels.limit(0)).score(None)[0] == 0


def test_long_labelled_texts_are_fitted_while_there_is_room(spark):
    """The texts are made up; the offending word occurs only in very long ones."""
    filler = "a calm and harmless sentence about rivers. " * 6000
    docs = [(i, f"{filler} you grumblesnout. {filler}" if i < 4 else f"{filler if i < 6 else ''} some other text {i}.") for i in range(40)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 4)) for i in range(40)], "doc_id long, toxic int")
    assert fit_toxicity(docs, labels).score("you grumblesnout")[0] > 0.5
    assert fit_toxicity(docs, labels, sample_chars=100_000).score("you grumblesnout")[0] < 0.01
