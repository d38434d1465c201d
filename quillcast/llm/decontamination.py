"""Finds benchmark items that leaked into documents.

Wherever a document shares a five-word shingle with the benchmark, a window as long as the items
with that shingle is cut out and gets a SimHash. A multi-index of the items' fingerprints yields all
items within a Hamming radius of it, and those are compared with the window exactly. Everything runs
as built-in SQL functions.

No leak is lost by cutting windows only there: moving a window on to its first shared shingle keeps
all shared shingles in it, and a window without any is not similar.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillcast.llm.storage import stored

#: Words of a shingle, and the weighted similarity from which a window counts as a leak.
SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Bits in which fingerprints may differ. Texts of 0.8 similarity differ in 10 of 64 bits on average;
#: about one pair in 100,000 of them differs in more than this.
RADIUS = 23
BLOCKS, BLOCK_BITS = 8, 8
#: Rows of a lookup table, of a few numbers each, that are sent to every executor at once.
BROADCAST_ROWS = 1_000_000


def shingled(rows: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and ``hashes``, the hashes of a text's shingles in order.

    Words are runs of letters and digits in lower case. A shorter text is one shingle; a text
    without words, or null, has none.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    last = F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))
    each = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(SHINGLE_WORDS)]))
    hashes = F.when(F.size("words") > 0, each).otherwise(F.array().cast("array<bigint>"))
    return rows.select(key, words.alias("words")).select(key, hashes.alias("hashes"))


def simhash(hashes: Column) -> Column:
    """64-bit SimHash of an array of hashes: a bit is set if over half of them have it."""

    def bits(k: Column) -> Column:
        # The counts of bits k and k + 32 share a number.
        low_bits = F.lit(1 << 32 | 1)
        half = F.size(hashes) / 2
        return F.aggregate(
            hashes,
            F.lit(0).cast("long"),
            lambda total, h: total + _shifted(h, k).bitwiseAND(low_bits),
            lambda total: F.when(total.bitwiseAND(F.lit(0xFFFFFFFF)) > half, _bit(k))
            .otherwise(F.lit(0).cast("long"))
            .bitwiseOR(F.when(_shifted(total, F.lit(32)) > half, _bit(k + 32)).otherwise(F.lit(0).cast("long"))),
        )

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(31)), bits), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def _shifted(number: Column, by: Column) -> Column:
    return F.call_function("shiftrightunsigned", number, by)


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shingles in common over shingles in all, repeats counted; 0 if both arrays are empty."""
    once = (F.size(F.array_distinct(a)) == F.size(a)) | (F.size(F.array_distinct(b)) == F.size(b))
    repeats = F.aggregate(
        F.array_distinct(a),
        F.lit(0),
        lambda total, x: total + F.least(F.size(F.filter(a, lambda y: y == x)), F.size(F.filter(b, lambda y: y == x))),
    )
    common = F.when(once, F.size(F.array_intersect(a, b))).otherwise(repeats)
    return common / F.greatest(F.size(a) + F.size(b) - common, F.lit(1))


def _in_parts(rows: DataFrame, table: DataFrame, on: list[str]) -> DataFrame:
    """Joins ``rows`` to a lookup table of any size, of which each pass sends out a part of bounded size.

    Rows are never shuffled, so it does not matter how long they are or how often a key occurs.
    """
    parts = max(1, -(-table.count() // BROADCAST_ROWS))
    part = F.pmod(F.xxhash64(*on), F.lit(parts))
    return reduce(DataFrame.unionByName, [rows.join(F.broadcast(table.where(part == i) if parts > 1 else table), on) for i in range(parts)])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that are in documents, in whole or nearly.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text``. Returns one row for each document
    and item whose best window reaches ``SIMILARITY``: ``doc_id``, ``item_id``, ``similarity`` and
    ``first_word``, where in the document's words the window begins. Items of fewer than five words
    are found only in documents with the same words and no others. Null and empty texts match
    nothing. Other columns are ignored.
    """
    items = shingled(benchmark, "item_id", "text").where(F.size("hashes") > 0)
    items = stored(items.select("*", simhash(F.col("hashes")).alias("print"), F.monotonically_increasing_id().alias("item")), "benchmark-items")
    lengths = items.select(F.size("hashes").alias("length"), F.explode("hashes").alias("hash"))
    anchors = stored(lengths.groupBy("hash").agg(F.collect_set("length").alias("lengths")), "benchmark-shingles")

    # The outer form keeps the optimizer from hashing every text again to filter out empty arrays.
    placed = shingled(docs, "doc_id", "text").select("doc_id", "hashes", F.posexplode_outer("hashes").alias("place", "hash"))
    shared = _in_parts(placed, anchors, ["hash"]).select("doc_id", "hashes", "place", F.explode("lengths").alias("length"))
    first = F.greatest(F.least("place", F.size("hashes") - F.col("length")), F.lit(0))
    windows = shared.select("doc_id", "length", first.alias("first_word"), F.slice("hashes", first + 1, F.col("length")).alias("window"))
    windows = stored(windows.withColumn("window_print", simhash(F.col("window"))), "benchmark-windows")

    # Fingerprints within the radius agree in some block but for ``RADIUS // BLOCKS`` bits at most.
    near = RADIUS // BLOCKS
    flips = [sum(1 << b for b in bits) for n in range(near + 1) for bits in combinations(range(BLOCK_BITS), n)]
    block = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")
    value = _shifted(F.col("print"), F.col("block") * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    index = items.select("item", "print", F.size("hashes").alias("length"), block)
    index = index.select("*", F.explode(F.array(*map(F.lit, flips))).alias("flip")).select(
        "item", "print", "length", "block", value.bitwiseXOR(F.col("flip")).alias("value")
    )
    blocks = windows.withColumnRenamed("window_print", "print").select("*", block).select("*", value.alias("value"))
    differing = F.col("print").bitwiseXOR(F.col("window_print"))
    earlier = F.exists(
        F.sequence(F.lit(0), F.lit(BLOCKS - 1)),
        lambda b: (b < F.col("block")) & (F.bit_count(_shifted(differing, b * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))) <= near),
    )
    pairs = _in_parts(blocks.withColumnRenamed("print", "window_print"), index, ["length", "block", "value"])
    pairs = pairs.where((F.bit_count(differing) <= RADIUS) & ~earlier).join(items.select("item", "item_id", "hashes"), "item")
    scored = pairs.select("doc_id", "item_id", "first_word", weighted_similarity(F.col("window"), F.col("hashes")).alias("similarity"))
    best = scored.where(F.col("similarity") >= SIMILARITY).groupBy("doc_id", "item_id")
    return best.agg(F.max("similarity").alias("similarity"), F.min_by("first_word", F.struct(-F.col("similarity"), "first_word")).alias("first_word"))
