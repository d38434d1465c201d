"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. A document's shingles give a SetSketch: registers that hold, on an exponential scale, the smallest
   of many random values of its shingles. Sketches of parts merge by the larger register. Each
   register agrees in two documents with a probability of at least their similarity.
2. Documents that agree in a whole band of registers meet. Their registers and sizes give the most
   likely similarity, and pairs far below the threshold part again.
3. Those left are grouped, and within each group full sets are compared. Only that decides.

Documents with equal sets count as one until the end. Groups of any size are cut into tiles that
different tasks compare, and a tile gives no more links than it has documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from quillcast.llm.components import connected_components
from quillcast.llm.storage import stored
from quillcast.session import ship_package

#: Registers of a sketch, and how many make a band. At a similarity of 0.85, two documents agree in
#: none of the 25 bands once in 90 million pairs.
REGISTERS, BAND = 100, 4
#: Base of the registers' scale and rate of the exponential values; 16 bits hold sets up to 1e27.
BASE, RATE, LARGEST = 1.001, 20.0, 65_535
#: How far below the threshold an estimate may lie for the full sets to be compared, in standard deviations.
DEVIATIONS = 5
#: Documents, and shingles in all, of one block of a group; two blocks are compared at once.
BLOCK_ROWS, BLOCK_SHINGLES = 2_048, 2_000_000
#: Number of short hashes of rows, which are sent to all tasks.
SHORT_HASHES = 1 << 22

_LINKS = "a long, b long"
_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, bits without a pattern
_HALF = np.uint64(32)
_FACTORS = np.array([xxh64_intdigest(b"factor", i) | 1 for i in range(REGISTERS)], np.uint64)[:, None]
_OFFSETS = np.array([xxh64_intdigest(b"offset", i) for i in range(REGISTERS)], np.uint64)[:, None]


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """64-bit hashes of the distinct shingles of ``width`` words, in order.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Fewer words are one
    shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    width = min(width, len(codes))
    n = len(codes) - width + 1
    value = np.full(n, width, np.uint64)
    for i in range(width):
        value = value * _MIX + codes[i : i + n]
        value ^= value >> _HALF
    value.sort()
    return value[np.append(True, value[1:] != value[:-1])]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch of a set: ``floor(1 - log_BASE(x))`` of each register's smallest value ``x``.

    The values are exponential with rate ``RATE``. As they grow with the uniform values behind them,
    the smallest uniform value is enough. The sketch of a union is the larger of each register.
    """
    sketch = np.zeros(REGISTERS, np.uint16)
    for at in range(0, len(shingles), 1024):  # few enough to stay in a core's cache
        least = (_FACTORS * shingles[at : at + 1024] + _OFFSETS).min(axis=1)
        value = -np.log1p(-(least + 0.5) / 2.0**64) / RATE
        step = np.floor(1 - np.log(value) / math.log(BASE))
        sketch = np.maximum(sketch, np.clip(step, 0, LARGEST).astype(np.uint16))
    return sketch


def likely_similarity(more: np.ndarray, fewer: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that makes the compared registers of two sets most likely.

    ``more`` and ``fewer`` count the registers in which the first set's are larger and smaller. With
    a base this close to 1, a register is larger with the share of the union that only the first
    set has, ``u - vJ``, for shares ``u`` and ``v`` of both sizes; the likelihood then has its peak at
    the smaller root of a quadratic equation.
    """
    u = sizes / (sizes + other_sizes)
    v = 1 - u
    equal = REGISTERS - more - fewer
    b = u * u * (REGISTERS - more) + v * v * (REGISTERS - fewer)
    root = np.sqrt(np.maximum(b * b - 4 * REGISTERS * equal * (u * v) ** 2, 0))
    return (b - root) / (2 * REGISTERS * u * v)


def _sketched(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, sketches = [], [], []
        for text in batch.column("text").to_pylist():
            shingles = shingle_set(text, width)
            sizes.append(len(shingles))
            sets.append(xxh3_128_digest(shingles.tobytes()))
            sketches.append(registers(shingles).tobytes() if len(shingles) else None)
        columns = [batch.column("id"), batch.column("key"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(sketches, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "key", "size", "set", "sketch"])


def _with_shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Replaces texts by their shingles."""
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            sets = [shingle_set(t, width).tobytes() for t in part.column("text").to_pylist()]
            yield part.drop_columns(["text"]).append_column("shingles", pa.array(sets, pa.binary()))


def _join(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Puts the rows ``i`` and ``j`` of each pair into one group, named by its first row."""
    while len(i):
        low = np.minimum(root[i], root[j])
        apart = (root[i] != low) | (root[j] != low)
        i, j, low = i[apart], j[apart], low[apart]
        for ends in (root[i], root[j]):
            np.minimum.at(root, ends, low)
        while (root[root] != root).any():
            root[:] = root[root]


def _links(table: pa.Table, root: np.ndarray) -> pa.Table:
    """One link for each row that isn't the first of its group."""
    moved = np.nonzero(root != np.arange(len(root)))[0]
    return pa.table({"a": table["number"].take(moved), "b": table["number"].take(root[moved])})


def _pairs(group: np.ndarray, first: np.ndarray, second: np.ndarray, limit: int = 100_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of a row of ``first`` and one of ``second`` in the same group; rows are in order of group."""
    own, met = np.nonzero(first)[0], np.nonzero(second)[0]
    low, high = (np.searchsorted(group[met], group[own], side) for side in ("left", "right"))
    if len(own) == len(met) == len(group):  # one block with itself: each pair once
        low = own + 1
    until = np.concatenate([[0], np.cumsum(high - low)])
    start = 0
    while start < len(own):
        end = max(start + 1, int(np.searchsorted(until, until[start] + limit, "right")) - 1)
        n = high[start:end] - low[start:end]
        offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(own[start:end], n), met[np.repeat(low[start:end], n) + offset]
        start = end


def _likely_links(table: pa.Table, percent: int) -> pa.Table:
    """Links among rows that share a band and whose registers don't rule out the wanted similarity."""
    table = table.sort_by("group")
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
    sizes, root = table["size"].to_numpy(), np.arange(len(table))
    wanted = percent / 100
    least = wanted - DEVIATIONS * math.sqrt(wanted * (1 - wanted) / REGISTERS)
    sides = (table[c].to_numpy(zero_copy_only=False) for c in ("first", "second"))
    for i, j in _pairs(table["group"].to_numpy(), *sides):
        fits = (root[i] != root[j]) & (100 * np.minimum(sizes[i], sizes[j]) >= percent * np.maximum(sizes[i], sizes[j]))
        i, j = i[fits], j[fits]
        a, b = sketches[i], sketches[j]
        likely = likely_similarity((a > b).sum(axis=1), (a < b).sum(axis=1), sizes[i], sizes[j]) >= least
        _join(root, i[likely], j[likely])
    return _links(table, root)


def _common(sets: list[np.ndarray], own: np.ndarray, met: np.ndarray) -> np.ndarray:
    """The number of common shingles of each row of ``own`` with each of ``met``."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders[shingle] > 1
    row, shingle = row[shared], (np.cumsum(holders > 1) - 1)[shingle[shared]]
    order = np.argsort(shingle, kind="stable")
    row, shingle = row[order], shingle[order]
    common = np.zeros((len(own), len(met)), np.float32)  # whole numbers, exact up to 16 million
    total = int((holders > 1).sum())
    step = max(1, min(total, 8_000_000 // len(sets)))
    for start in range(0, total, step):
        at, to = np.searchsorted(shingle, [start, start + step])
        holds = np.zeros((len(sets), step), np.float32)
        holds[row[at:to], shingle[at:to] - start] = 1
        common += holds[own] @ holds[met].T
    return common


def _confirmed_links(table: pa.Table, percent: int) -> pa.Table:
    """Links among rows of a group whose full sets are similar enough."""
    table = table.sort_by("group")
    sizes, root = table["size"].to_numpy(), np.arange(len(table))
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    first, second = (table[c].to_numpy(zero_copy_only=False) for c in ("first", "second"))
    group = table["group"].to_numpy()
    cuts = np.nonzero(group[1:] != group[:-1])[0] + 1
    for start, end in zip([0, *cuts], [*cuts, len(group)], strict=True):
        own, met = np.nonzero(first[start:end])[0], np.nonzero(second[start:end])[0]
        common = _common(sets[start:end], own, met).astype(np.int64)
        union = sizes[start + own][:, None] + sizes[start + met] - common
        i, j = np.nonzero(100 * common >= percent * union)
        _join(root, start + own[i], start + met[j])
    return _links(table, root)


def _tiles(rows: DataFrame, blocks: Column, cells: int) -> DataFrame:
    """Deals each ``group`` into blocks, and every pair of blocks to a task of its own.

    Groups of one block share ``cells`` tasks. ``first`` and ``second`` tell a row's side in a task.
    """
    rows = rows.withColumn("blocks", blocks.cast("int")).withColumn("own", F.pmod(F.xxhash64("number"), "blocks").cast("int"))
    rows = rows.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    large = F.col("blocks") > 1
    return rows.withColumns({
        "large": large,
        "cell": F.when(large, F.col("group")).otherwise(F.pmod("group", F.lit(cells))),
        "low": F.least("own", "met"),
        "high": F.greatest("own", "met"),
        "first": F.col("own") <= F.col("met"),
        "second": F.col("own") >= F.col("met"),
    }).drop("blocks", "own", "met")


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets that agree in a band of registers and are probably similar enough."""
    width = 2 * BAND
    bands = F.array(*(F.xxhash64(F.lit(b), F.substring("sketch", 1 + b * width, width)) for b in range(REGISTERS // BAND)))
    keys = sets.select("number", F.explode(bands).alias("group"))
    met = keys.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(keys.join(met, "group"), "setsketch-bands")
    rows = _tiles(met, F.ceil(F.col("n") / BLOCK_ROWS), 1 + met.count() // (8 * BLOCK_ROWS)).drop("n")
    rows = rows.join(sets.select("number", "size", "sketch"), "number")
    return rows.groupBy("large", "cell", "low", "high").applyInArrow(lambda t: _likely_links(t, percent), _LINKS)


def _perhaps_wanted(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents that ``rows`` name by ``id`` and ``key``, and few others.

    Most texts have no likely partner, or are further copies. Short hashes, of which there are only
    so many, keep them out of the join that moves texts.
    """
    short = F.pmod(F.xxhash64("id", "key"), F.lit(SHORT_HASHES)).alias("short")
    return docs.withColumn("short", short).join(F.broadcast(rows.select(short).distinct()), "short", "left_semi")


def _confirmed(docs: DataFrame, sets: DataFrame, likely: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between sets of the same likely component whose similarity holds on full sets."""
    rows = likely.select(F.col("node").alias("number"), F.xxhash64("component").alias("group")).join(sets.drop("set", "sketch"), "number")
    sums = rows.groupBy("group").agg(F.count("*").alias("n"), F.sum("size").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("shingles") / BLOCK_SHINGLES))
    rows = stored(rows.join(sums.select("group", blocks.alias("n")), "group"), "setsketch-likely")
    cells = 1 + (rows.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES
    # One text for each set: that of the row with the smallest id. Ids may be null, so the text's hash counts too.
    wanted = rows.select("number", "group", "size", "n", F.col("id").alias("doc"), F.col("key").alias("hash"))
    found = _perhaps_wanted(docs, rows).join(wanted, F.col("id").eqNullSafe(F.col("doc")) & (F.col("key") == F.col("hash")))
    found = found.select("number", "group", "size", "n", "text").mapInArrow(
        lambda batches: _with_shingles(batches, width), "number long, group long, size long, n long, shingles binary"
    )
    tiles = _tiles(found, F.col("n"), cells).drop("n")
    return tiles.groupBy("large", "cell", "low", "high").applyInArrow(lambda t: _confirmed_links(t, percent), _LINKS)


def group_by_shingles(
    docs: DataFrame, shingle_words: int = 5, percent: int = 85, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The near-duplicate group of every document.

    Documents are linked if their distinct shingles have a Jaccard similarity of ``percent`` or more.
    Returns one row for each row of ``docs``: its id, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links, the document's own included) and ``kept`` (whether that is its own id).

    Null and empty texts have no shingles and are linked with nothing. Repeated rows are linked like
    copies. A null id is grouped but never names a group, unless the group has no other; such rows
    have a null ``kept``. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("key"), F.col(text_column).alias("text"))
    id_type = docs.schema[id_column].dataType.simpleString()
    sketches = texts.mapInArrow(
        lambda batches: _sketched(batches, shingle_words), f"id {id_type}, key long, size long, set binary, sketch binary"
    )
    sketches = stored(sketches, "setsketch-documents")
    one = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "key")).alias("one")
    sets = sketches.where("size > 0").groupBy("set").agg(one, F.first("size").alias("size"), F.first("sketch").alias("sketch"))
    # Sets are numbered, as most of what follows moves one small row for each band of a set.
    number = F.monotonically_increasing_id().alias("number")
    sets = stored(sets.select(number, "set", "one.id", "one.key", "size", "sketch"), "setsketch-sets")
    likely = connected_components(_candidates(sets, percent))
    links = _confirmed(texts, sets, likely, shingle_words, percent)
    linked = connected_components(links).select(F.col("node").alias("number"), F.col("component").alias("root"))
    names = linked.join(sets.select("number", "id"), "number").groupBy("root").agg(F.min("id").alias("component_id"))
    named = sets.select("number", "set", "id").join(linked.join(names, "root"), "number", "left")
    named = named.select("set", F.coalesce("component_id", "id").alias("component_id"))
    found = sketches.select("id", "size", "set").join(named, "set", "left")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"),
    )
