"""How far the sources of each language differ in their words.

Each task folds whole documents into stripes: for a term, the number of documents that hold it and
its count in every source. A task hands on its stripes when they fill their share of memory and
at its end, so what is shuffled grows with distinct terms, not with words. Merged stripes are dealt
into blocks, and each block compares all groups over its own terms. Only sums for pairs of
groups and each group's leading terms leave it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillcast.llm.storage import stored
from quillcast.session import ship_package

#: Scale of the shares: a term's share of its group, in billionths.
SHARE = 1_000_000_000
#: Counts that a task holds before it hands them on; about 100 bytes each.
STRIPE_COUNTS = 1_000_000
#: Counts, zeros included, that one block compares at once.
BLOCK_COUNTS = 4_000_000

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_STRIPES = "lang string, term string, docs long, sources array<struct<source:string,n:long>>"
_FOUND = "lang string, source string, part string, item string, value long"


def terms(text: str) -> list[bytes]:
    """Runs of ASCII letters and characters beyond ASCII, as UTF-8; only A-Z are lower-cased."""
    return text.encode().translate(_LETTERS).split()


def _stripes(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Folds documents into one stripe a language and term; hands them on at ``limit`` counts."""
    held: dict[str, dict[bytes, list]] = {}
    size = 0

    def hand_on() -> Iterator[pa.RecordBatch]:
        for lang, stripes in held.items():
            found = iter(stripes.items())
            while part := list(islice(found, 50_000)):
                counts = [sources for _, (_, sources) in part]
                entries = [
                    pa.array(chain.from_iterable(counts), pa.string()),
                    pa.array(chain.from_iterable(c.values() for c in counts), pa.int64()),
                ]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(part)),
                    "term": pa.array([term for term, _ in part], pa.binary()).cast(pa.string()),
                    "docs": pa.array([docs for _, (docs, _) in part], pa.int64()),
                    "sources": pa.ListArray.from_arrays(
                        list(accumulate(map(len, counts), initial=0)), pa.StructArray.from_arrays(entries, ["source", "n"])
                    ),
                })
        held.clear()

    for batch in batches:
        for text, lang, source in zip(*(batch.column(c).to_pylist() for c in ("text", "lang", "source")), strict=True):
            stripes = held.setdefault(lang, {})
            for term, n in Counter(terms(text)).items():
                stripe = stripes.get(term)
                if stripe is None:
                    stripes[term] = [1, {source: n}]
                    size += 1
                    continue
                stripe[0] += 1
                counts = stripe[1]
                if source in counts:
                    counts[source] += n
                else:
                    counts[source] = n
                    size += 1
            if size >= limit:
                yield from hand_on()
                size = 0
    yield from hand_on()


def merged_stripes(docs: DataFrame, stripe_counts: int = STRIPE_COUNTS) -> DataFrame:
    """One row a language and term: ``docs`` that hold it and ``sources`` with their counts.

    Null text, language and source count as empty; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    read = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    parts = read.mapInArrow(lambda batches: _stripes(batches, stripe_counts), _STRIPES)
    # Dealt by term once, so both sums below find a term's rows together. The entry without a source
    # carries the number of documents.
    parts = parts.repartition("lang", "term")
    entry = F.explode(F.concat(F.array(F.struct(F.lit(None).cast("string").alias("source"), F.col("docs").alias("n"))), "sources"))
    sums = parts.select("lang", "term", entry.alias("e")).groupBy("lang", "term", "e.source").agg(F.sum("e.n").alias("n"))
    return sums.groupBy("lang", "term").agg(
        F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("docs"),
        F.collect_list(F.when(F.col("source").isNotNull(), F.struct("source", "n"))).alias("sources"),
    )


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(SHARE * counts / total)`` without overflow, for totals below 9e15."""
    share = np.zeros_like(counts)
    for _ in range(3):  # three digits at a time
        counts = counts * 1000
        share = share * 1000 + counts // total
        counts = counts % total
    return share + 1


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compared(stripes: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """What one block of terms adds: sums for all pairs of its language's groups, and leading terms."""
    sources = groups["source"].to_pylist()
    total = groups["n"].to_numpy() + 2 * groups["kept"].to_numpy()
    whole = groups["lang_n"][0].as_py() + 2 * groups["kept"][0].as_py()
    lang = groups["lang"][0].as_py()
    gaps = np.zeros((len(sources), len(sources)), np.int64)
    rows: list[tuple[str, str, str, int]] = []
    stripes = stripes.sort_by("term")
    step = max(1, BLOCK_COUNTS // len(sources))
    for start in range(0, len(stripes), step):
        part = stripes.slice(start, step)
        names = part["term"].to_pylist()
        counts = np.zeros((len(sources), len(names)), np.int64)
        entries = part["sources"].combine_chunks()
        name, n = entries.flatten().flatten()
        counts[pc.index_in(name, pa.array(sources)), np.repeat(np.arange(len(names)), entries.value_lengths())] = n
        p = shares(counts + 2, total[:, None])
        q = shares(counts.sum(axis=0) + 2, whole)
        for i in range(len(sources)):
            gaps[i, i + 1 :] += _gap(p[i], p[i + 1 :]).sum(axis=1)
            leading = np.nonzero((counts[i] > 0) & (p[i] > q))[0]
            values = _gap(p[i, leading], q[leading])
            # Terms are in order, so a stable sort leaves the smaller one first among equals.
            for j in np.argsort(-values, kind="stable")[:top]:
                rows.append((sources[i], "term", names[leading[j]], int(values[j])))
    gaps += gaps.T
    rows += [(a, "pair", b, int(gaps[i, j])) for i, a in enumerate(sources) for j, b in enumerate(sources) if i != j]
    columns = list(zip(*rows, strict=True)) if rows else [[], [], [], []]
    types = [pa.string(), pa.string(), pa.string(), pa.int64()]
    return pa.table([pa.array([lang] * len(rows), pa.string()), *map(pa.array, columns, types)], ["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How each source of a language differs from the others, and by which terms from the language.

    Terms in fewer than ``min_docs`` documents of a language are left out. A term's share of a group
    is ``p = 1 + floor(1e9 * (count + 2) / (N + 2 V))`` for the group's ``N`` occurrences of the
    language's ``V`` terms, and two shares differ by ``floor((p - q)^2 / (p + q))``.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has each other source as item,
    with the differences of all terms added up. Part ``term`` has the ``top`` terms that the
    source uses more than its language does. Null ``text``, ``lang`` and ``source`` count as empty.
    A source without terms still has its pairs. A repeated row counts as another document.
    """
    kept = stored(merged_stripes(docs).where(F.col("docs") >= min_docs), "divergence-stripes")
    counts = kept.select("lang", F.explode("sources").alias("e")).groupBy("lang", "e.source").agg(F.sum("e.n").alias("n"))
    text = {c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")}
    groups = docs.select(*text.values()).distinct().join(counts, ["lang", "source"], "left").fillna(0, ["n"])
    langs = groups.groupBy("lang").agg(F.count("*").alias("groups"), F.sum("n").alias("lang_n"))
    langs = langs.join(kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left").fillna(0, ["kept"])
    blocks = F.greatest(F.lit(1), F.ceil(F.col("kept") * F.col("groups") / BLOCK_COUNTS)).cast("int")
    langs = stored(langs.withColumn("blocks", blocks), "divergence-languages")
    block = F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block")
    dealt = kept.join(langs.select("lang", "blocks"), "lang").select("lang", block, "term", "sources")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    seen = groups.join(langs, "lang").select("lang", every, "source", "n", "lang_n", "kept")

    def compare(stripes: pa.Table, groups: pa.Table) -> pa.Table:
        return _compared(stripes, groups, top)

    key = ["lang", "block"]
    found = dealt.groupBy(*key).cogroup(seen.groupBy(*key)).applyInArrow(compare, _FOUND)
    # A term lies in one block, so only pairs have several values to add up.
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
