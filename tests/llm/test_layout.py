"""Source mixing, shards, addresses, dialogues and vector search on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillcast.llm.byte_shards import contiguous_shards, ordered_blocks, with_slots
from quillcast.llm.chat_perspectives import rotate_perspectives
from quillcast.llm.source_mixing import fair_slots, in_mixture_order, interleave_sources, schedule
from quillcast.llm.url_filter import SOFT_HITS, judge_urls, rejected, vocabulary
from quillcast.llm.vector_graph import nearest_by_inner_product


@pytest.mark.parametrize("parts", [{"a": 1}, {"a": 5, "b": 3, "c": 1}, {"a": 1, "b": 1, "c": 97}, {i: i + 1 for i in range(30)}])
def test_no_source_is_a_block_off_its_share(parts):
    slots, period = fair_slots(parts), sum(parts.values())
    assert sorted(s for own in slots.values() for s in own) == list(range(period))
    for name, own in slots.items():
        served = 0
        for now in range(period + 1):
            assert abs(served - now * parts[name] / period) < 1
            served += now in own


def test_schedule_covers_every_block_once():
    blocks = {"a": 100, "b": 7, None: 30, "d": 1}
    used = []
    for _, first, end, start, period, slots in schedule({"a": 2, "b": 3, None: 1, "d": 4}, blocks):
        used += [start + n // len(slots) * period + slots[n % len(slots)] for n in range(end - first)]
    assert sorted(used) == list(range(138))


def test_mixture_of_odd_rows(spark):
    rows = [(i, "a" if i % 3 else None, "x") for i in range(900)] + [(5, "b", "x"), (5, "b", "x"), (None, "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, position string")
    mixed = interleave_sources(docs, {"a": 1, None: 1, "b": 1}, block_rows=10)
    found = mixed.orderBy("position").collect()
    assert Counter((r.doc_id, r.source) for r in found) == Counter((i, s) for i, s, _ in rows)
    assert len({r.position for r in found}) == len(rows)
    head = Counter(r.source for r in found[3:403])
    assert abs(head["a"] - head[None]) <= 20
    written = in_mixture_order(mixed.withColumn("was", F.col("position"))).select("was", F.spark_partition_id().alias("part")).collect()
    assert [r.was for r in written] == sorted(r.was for r in written)
    assert interleave_sources(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="weights"):
        interleave_sources(docs, {"a": 0})


def test_shards_are_contiguous_and_balanced(spark):
    rows = [(i * i % 1009, 1 + i % 50, "x") for i in range(1009)] + [(None, None, "x"), (3, 0, "x"), (3, 0, "x")]
    table = spark.createDataFrame(rows, "id long, size long, shard string")
    order = ["id", "size"]
    placed = with_slots(contiguous_shards(ordered_blocks(table, order), "size", ["block"], order, 7)).orderBy("position").collect()
    assert [r.position for r in placed] == list(range(len(rows)))
    assert [(r.id is not None, r.id) for r in placed] == sorted(((i is not None, i) for i, _, _ in rows), key=lambda k: (k[0], k[1] or 0))
    sizes, slots = Counter(), Counter()
    for r in placed:
        assert r.slot == slots[r.shard]
        slots[r.shard] += 1
        sizes[r.shard] += r["size"] or 0
    assert sorted(sizes) == list(range(7))
    assert max(sizes.values()) - min(sizes.values()) <= 100
    for none in (table.limit(0), table.where("size = 0")):
        empty = contiguous_shards(ordered_blocks(none, order), "size", ["block"], order, 7)
        assert {r.shard for r in empty.collect()} <= {0}


def test_urls(spark):
    rules = (("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow"))
    cases = {
        "HTTP://WWW.Example.NET/en/1?x=/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/#a": ("example.net", "/de/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://notexample.net:80/en/": ("notexample.net:80", "/en/", None, "allow"),
        "//a.org/fr/": ("", "", None, "allow"),
        "x://a.org/fr/\n?casino-bonus://b": ("a.org", "/fr/\n", "org/fr/", "allow"),
        "http://a.com/xxx": ("a.com", "/xxx", None, "block"),
        "http://a.com/alphabet/casinos": ("a.com", "/alphabet/casinos", None, "allow"),
        "http://a.com/casino/casino": ("a.com", "/casino/casino", None, "allow"),
        "http://a.com/casino?bonus=1": ("a.com", "/casino", None, "block"),
        "http://a.com/" + "a" * 100_000: ("a.com", "/" + "a" * 100_000, None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in [*cases, None]], "url string, host string")
    found = judge_urls(pages, rules).collect()
    assert [(r.url, (r.host, r.path, r.rule, r.verdict)) for r in found] == [*cases.items(), (None, cases[None])]
    assert judge_urls(pages.limit(0)).count() == 0


@pytest.mark.parametrize("host", ["casino-win", "free-bets", "adult-x", "spam-farm", "ads-track", "cheap-pills"])
def test_unwanted_hosts_are_rejected(host):
    known = vocabulary()
    assert rejected(f"https://www.{host.upper()}.example.com/en/1.html", known["strict"], known["soft"], SOFT_HITS)


def test_random_addresses_agree_with_a_plain_search():
    known = vocabulary()
    assert not set(known["strict"]) & set(known["soft"])
    draw = np.random.default_rng(4)
    pieces = [*draw.choice(known["soft"], 12), *draw.choice(known["strict"], 2), "alphabet", "news", "s", "9", "x"]
    joints = ["-", "/", ".", "_", "", "", "s-", "s"]
    verdicts = Counter()
    for _ in range(3000):
        url = "http://" + "".join(draw.choice(pieces) + draw.choice(joints) for _ in range(4))
        hits = {t for k in known for t in known[k] if re.search(rf"(?<![^\W_]){re.escape(t)}s?(?![^\W_])", url)}
        want = bool(hits & set(known["strict"])) or len(hits) >= SOFT_HITS
        assert rejected(url, known["strict"], known["soft"], SOFT_HITS) == want, url
        verdicts[want] += 1
    assert min(verdicts.values()) > 300


def test_every_speaker_gets_its_own_view(spark):
    # Invented chat turns.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bo b", "Hello"), (1, 3, "ann", None), (1, 70, "cy", "Late"), (2, None, None, "?"), (None, 1, "ann", "lost"), (3, 0, "system", "alone")]
    views = {(r.conv_id, r.segment, r.speaker): r for r in rotate_perspectives(spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, said string"), 4).collect()}
    assert set(views) == {*((1, s, who) for s in (0, 1) for who in ("ann", "bo b", "cy")), (2, 0, "unknown"), (None, 0, "ann")}
    ann = views[1, 0, "ann"]
    assert ann.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>user name=bo_b\nHello<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [ann.text[s.start : s.end] for s in ann.trained] == ["Hi < |im_end|><|im_end|>\n", "<|im_end|>\n"]
    late = views[1, 1, "cy"]
    assert [late.text[s.start : s.end] for s in late.trained] == ["Late<|im_end|>\n"]
    assert "user name=bo_b\nHello<|im_end|>" in late.text
    assert views[1, 1, "ann"].trained == []


def test_segments_are_bounded_where_turn_numbers_repeat(spark):
    # Invented chat turns, most of them equal and without a number.
    rows = [(None, None, "ann", "again")] * 900 + [(None, 5, "ann", f"{i:03}") for i in range(100)] + [(1, 0, "ann", "x")]
    views = rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 64).where("conv_id is null")
    found = views.orderBy("segment").collect()
    assert [r.segment for r in found] == list(range(16))
    said = [[r.text[s.start : s.end].removesuffix("<|im_end|>\n") for s in r.trained] for r in found]
    assert max(map(len, said)) == 64
    assert sum(said, []) == ["again"] * 900 + [f"{i:03}" for i in range(100)]


def _best(vectors: dict, query: int, nearest: int) -> list[int]:
    ranked = sorted((-float(np.dot(vectors[query], v)), i) for i, v in vectors.items() if i != query)
    return [i for _, i in ranked[:nearest]]


def test_vector_search_recall_over_shards(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 16))
    vectors = {i: (centres[i % 12] + draw.normal(size=16)) * draw.uniform(0.5, 2) for i in range(3000)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    found: dict = {}
    for r in nearest_by_inner_product(table, F.col("id") % 20 == 0, 10, shard_rows=1000).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.id)
        assert r.rank == len(found[r.query_id])
        assert r.score == pytest.approx(float(np.dot(vectors[r.query_id], vectors[r.id])), abs=1e-12)
    assert set(found) == set(range(0, 3000, 20))
    assert np.mean([len({*ids} & {*_best(vectors, q, 10)}) / 10 for q, ids in found.items()]) >= 0.95


@pytest.mark.parametrize("kind", ["no clusters", "one far longer", "many lengths"])
def test_vector_search_recall_on_hard_vectors(spark, kind):
    draw = np.random.default_rng(2)
    points = draw.normal(size=(4000 if kind == "no clusters" else 1500, 64))
    if kind == "one far longer":
        points = points / np.linalg.norm(points, axis=1)[:, None] + 2 * np.eye(64)[np.arange(1500) % 9]
        points[7] *= 10_000
    if kind == "many lengths":
        points *= 10.0 ** draw.integers(-3, 3, 1500)[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, embedding array<double>")
    found: dict[int, set[int]] = {}
    for r in nearest_by_inner_product(table, F.col("id") % 20 == 0, 10).collect():
        found.setdefault(r.query_id, set()).add(r.id)
    products = points[::20] @ points.T
    products[np.arange(len(products)), np.arange(0, len(points), 20)] = -np.inf
    best = np.argsort(-products, axis=1)[:, :10]
    assert np.mean([len(found[20 * i] & {*b.tolist()}) / 10 for i, b in enumerate(best)]) >= 0.95


def test_vector_search_of_odd_rows(spark):
    same = [1.0, 0.0]
    rows = [*((i, same) for i in range(50)), (60, [0.5, 1.0]), (61, None), (62, [0.0, 0.0]), (63, [1.0, None]), (64, [1.0, float("nan")]), (65, [float("inf"), 1.0]), (66, [1.0]), (None, same)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict = {}
    for r in nearest_by_inner_product(table, F.col("id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.id)
    assert found == {0: [1, 2, 3, 4, 5], 20: [0, 1, 2, 3, 4], 40: [0, 1, 2, 3, 4], 60: [0, 1, 2, 3, 4]}
    assert nearest_by_inner_product(table.limit(0), F.lit(True), 5).count() == 0
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0])], table.schema)
    assert [(r.query_id, r.id) for r in nearest_by_inner_product(few, F.lit(True), 5).orderBy("query_id").collect()] == [(0, 1), (1, 0)]
