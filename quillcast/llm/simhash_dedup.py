"""Near-duplicate documents by SimHash: fingerprints within a few bits of each other are linked.

Fingerprints are compared exactly, tile against tile. A tile holds the fingerprints whose four
16-bit words have the same population counts. Two fingerprints within ``max_bits`` of each other
have counts that differ by ``max_bits`` in total at most, so all other pairs of tiles are skipped
unseen, and no pair within the radius is lost.
"""

from __future__ import annotations

from itertools import product, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quillcast.llm.components import connected_components
from quillcast.llm.storage import stored
from quillcast.session import ship_package

#: Seed of the shingle hash.
SEED = 42
#: Fingerprints of either side that one task compares at once.
TILE_ROWS = 16_384
WORDS, WORD_BITS = 4, 16

_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text, as a signed number.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A bit is set if more
    than half of the shingles' hashes have it, repeats counted. A text of fewer words is one
    shingle; a text without words, or null, gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - width + 1)
    # Eight counters share a 64-bit lane; a byte holds the counts of 255 hashes before it is added up.
    lanes = (hashes >> _SHIFTS) & _LANES
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=1)
    counts = sums.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    shift, byte = np.nonzero(2 * counts > len(hashes))
    value = sum(1 << int(bit) for bit in shift + 8 * byte)
    return value - (1 << 64) if value >> 63 else value


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """SimHash of a string column; see :func:`fingerprint`."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text.cast("binary"))


def _cell(counts: list[Column], max_bits: int) -> Column:
    """One number for the population counts of the words; steps of up to ``max_bits`` stay apart."""
    base = WORD_BITS + 1 + 2 * max_bits
    return sum(((c + max_bits) * base**i for i, c in enumerate(counts)), F.lit(0)).cast("int")


def _steps(max_bits: int) -> list[int]:
    """Distances from a cell to itself and to half of the cells in reach; the others reach back."""
    base = WORD_BITS + 1 + 2 * max_bits
    near = (v for v in product(range(-max_bits, max_bits + 1), repeat=WORDS) if sum(map(abs, v)) <= max_bits)
    return sorted(s for v in near if (s := sum(x * base**i for i, x in enumerate(v))) >= 0)


def _linked(table: pa.Table, max_bits: int, rows: int = 512) -> pa.Table:
    """Links among the fingerprints of one group of tiles: each to the smallest it is connected to here.

    Within a dense group that is one link a fingerprint, not one a pair; the components stay the same.
    """
    values = table["fingerprint"].to_numpy().view(np.uint64)
    home = table["home"].to_numpy(zero_copy_only=False)
    own, met = values[home], values[~home]
    nodes = ranks = root = None
    for start in range(0, len(own), rows):
        tile = own[start : start + rows]
        i, j = np.nonzero(np.bitwise_count(tile[:, None] ^ met) <= max_bits)
        different = tile[i] != met[j]
        i, j = i[different], j[different]
        if not len(i):
            continue
        if nodes is None:
            nodes, ranks = np.unique(values, return_inverse=True)
            ranks, root = (ranks[home], ranks[~home]), np.arange(len(nodes))
        i, j = ranks[0][start + i], ranks[1][j]
        while True:
            low = np.minimum(root[i], root[j])
            if (root[i] == low).all() and (root[j] == low).all():
                break
            for ends in (root[i], root[j]):
                np.minimum.at(root, ends, low)
            while (root[root] != root).any():
                root = root[root]
    if nodes is None:
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    moved = np.nonzero(root != np.arange(len(root)))[0]
    return pa.table({"a": nodes[moved].view(np.int64), "b": nodes[root[moved]].view(np.int64)})


def fingerprint_links(prints: DataFrame, max_bits: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links that connect all distinct ``fingerprint`` values within ``max_bits`` of each other.

    Returns columns ``a`` and ``b``. Tiles of more than ``tile_rows`` rows are cut into blocks,
    and every block of one meets every block of the other.
    """
    ship_package(prints.sparkSession)
    mask = (1 << WORD_BITS) - 1
    words = [F.bit_count(F.shiftrightunsigned("fingerprint", WORD_BITS * i).bitwiseAND(F.lit(mask))) for i in range(WORDS)]
    prints = prints.select("fingerprint", _cell(words, max_bits).alias("cell"))
    reach = F.explode(F.array(*map(F.lit, _steps(max_bits)))).alias("step")
    # One row a cell: 17 ** 4 = 83,521 at most, however many documents there are.
    sizes = prints.groupBy("cell").agg(F.count("*").alias("n"))
    guests = sizes.select("cell", "n", reach).groupBy((F.col("cell") + F.col("step")).alias("cell")).agg(F.sum("n").alias("met"))
    blocks = sizes.join(guests, "cell").select(
        "cell",
        F.ceil(F.col("n") / tile_rows).cast("int").alias("own_blocks"),
        F.ceil(F.col("met") / tile_rows).cast("int").alias("met_blocks"),
    )
    blocks = F.broadcast(stored(blocks, "simhash-tiles"))
    part = F.xxhash64("fingerprint")
    home = prints.join(blocks, "cell").select(
        "cell",
        F.pmod(part, "own_blocks").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("met_blocks") - 1).cast("array<bigint>")).alias("met"),
        "fingerprint",
        F.lit(True).alias("home"),
    )
    visiting = prints.select("fingerprint", "cell", reach).select("fingerprint", (F.col("cell") + F.col("step")).alias("cell"))
    visiting = visiting.join(blocks, "cell").select(
        "cell",
        F.explode(F.sequence(F.lit(0), F.col("own_blocks") - 1).cast("array<bigint>")).alias("own"),
        F.pmod(part, "met_blocks").alias("met"),
        "fingerprint",
        F.lit(False).alias("home"),
    )

    def compare(table: pa.Table) -> pa.Table:
        return _linked(table, max_bits)

    return home.unionByName(visiting).groupBy("cell", "own", "met").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row for each row of ``docs``: its id, ``fingerprint`` (long) and ``component_id``,
    the smallest id reachable over fingerprints that differ in ``max_bits`` bits at most.
    Null and empty texts have fingerprint zero and are linked like any other. A null id is grouped
    but never names a group, unless the group has no other. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    prints = docs.select(F.col(id_column).alias("id"), fingerprint_column(F.col(text_column), shingle_words).alias("fingerprint"))
    prints = stored(prints, "simhash-fingerprints")
    # Equal fingerprints meet here, so a text copied a million times is compared once.
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-distinct")
    members = connected_components(fingerprint_links(distinct, max_bits))
    members = members.select(F.col("node").alias("fingerprint"), F.col("component").alias("root"))
    rooted = distinct.join(members, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The documents without near duplicates: the one with the smallest ``doc_id`` of each group stays.

    Rows that repeat a ``doc_id`` count as one document. Documents without an id are all kept,
    since a group's decision cannot name them.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    known = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return known.unionByName(docs.where("doc_id is null")).select(docs.columns)
