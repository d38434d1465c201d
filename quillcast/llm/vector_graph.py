"""Approximate nearest neighbours over a directed graph with pruned, diverse edges.

Vectors are dealt into shards of bounded size with lengths of the same order, and each shard gets its
own graph. A vector's neighbours are proposed by a greedy search through the graph built so far. Robust pruning keeps the
nearest proposal, drops those that are much nearer to it than to the vector, and goes on with the
rest, so that few edges lead in many directions. A query runs a beam search in every shard. How wide a
shard's beam is follows from its recall, measured against all vectors of the shard on a sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillcast.llm.storage import stored
from quillcast.session import ship_package

#: Distinct vectors in a shard, and queries that search one at a time, on average.
SHARD_ROWS, QUERY_ROWS = 8_192, 2_048
#: Edges of a vector, entries kept in a search, and by how much pruning relaxes distances.
DEGREE, BEAM, RELAXED = 32, 64, 1.2
#: Recall that a beam must reach on a shard's sample, and vectors in it. Beams double until it is reached.
RECALL, SAMPLE = 0.97, 64
#: Entries of a beam that are followed in one step, and searches that run side by side.
_STEP, _BATCH = 4, 512


def beam_search(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest points that a search from ``entries`` finds for each query, nearest first.

    Returns their places (-1 where there are fewer) and squared distances, less the query's own square.
    """
    square = np.einsum("nd,nd->n", points, points)
    n, places, far = len(points), [], []
    for begin in range(0, len(queries), _BATCH):
        q = queries[begin : begin + _BATCH]
        rows = np.arange(len(q))[:, None]
        ids = np.broadcast_to(entries, (len(q), len(entries))).copy()
        dist = square[entries] - 2 * q @ points[entries].T
        seen = np.zeros((len(q), n), np.int32)  # 0: not seen; else the column that saw the point last
        seen[:, entries] = -1
        pad = max(0, beam - ids.shape[1])
        ids = np.pad(ids, ((0, 0), (0, pad)), constant_values=-1)
        dist = np.pad(dist, ((0, 0), (0, pad)), constant_values=np.inf)
        over = np.isinf(dist)
        while True:
            open_dist = np.where(over, np.inf, dist)
            nearest = np.argpartition(open_dist, _STEP - 1, axis=1)[:, :_STEP]
            chosen = np.isfinite(open_dist[rows, nearest])
            if not chosen.any():
                break
            over[rows, nearest] = True
            near = np.where(chosen[:, :, None], edges[ids[rows, nearest]], -1).reshape(len(q), -1)
            fresh = (near >= 0) & (seen[rows, near] == 0)
            i, j = np.nonzero(fresh)
            seen[i, near[i, j]] = j + 1
            once = seen[i, near[i, j]] == j + 1  # a point that several edges lead to counts once
            i, j = i[once], j[once]
            new = near[i, j]
            fresh_dist = np.full(near.shape, np.inf, np.float32)
            fresh_dist[i, j] = square[new] - 2 * np.einsum("pd,pd->p", q[i], points[new])
            ids, dist = np.hstack([ids, near]), np.hstack([dist, fresh_dist])
            over = np.hstack([over, np.isinf(fresh_dist)])
            keep = np.argpartition(dist, beam - 1, axis=1)[:, :beam]
            ids, dist, over = ids[rows, keep], dist[rows, keep], over[rows, keep]
        order = np.argsort(dist, axis=1, kind="stable")
        ids, dist = ids[rows, order], dist[rows, order]
        places.append(np.where(np.isinf(dist), -1, ids))
        far.append(dist)
    return np.concatenate(places), np.concatenate(far)


def robust_prune(points: np.ndarray, own: np.ndarray, proposed: np.ndarray, degree: int, relaxed: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each of the points ``own``, out of ``proposed`` (-1: none)."""
    out = np.full((len(own), degree), -1, np.int32)
    for begin in range(0, len(own), _BATCH):
        p, c = own[begin : begin + _BATCH], proposed[begin : begin + _BATCH]
        rows = np.arange(len(p))
        # Repeats of a candidate, and the point itself, do not count.
        c = np.sort(c, axis=1)
        gone = (c < 0) | (c == p[:, None])
        gone[:, 1:] |= c[:, 1:] == c[:, :-1]
        x = points[c]
        square = np.einsum("bcd,bcd->bc", x, x)
        among = square[:, :, None] + square[:, None, :] - 2 * x @ x.transpose(0, 2, 1)
        to_own = np.einsum("bcd,bcd->bc", x - points[p][:, None], x - points[p][:, None])
        for k in range(degree):
            left = np.where(gone, np.inf, to_own)
            best = left.argmin(axis=1)
            some = np.isfinite(left[rows, best])
            if not some.any():
                break
            out[begin + rows[some], k] = c[rows[some], best[some]]
            gone |= relaxed**2 * among[rows, best] <= to_own
            gone[rows, best] = True
    return out


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relaxed: float = RELAXED) -> tuple[np.ndarray, np.ndarray]:
    """Edges (a row for each point, -1 where there are fewer) and the points where searches start."""
    n = len(points)
    draw = np.random.default_rng(n)
    centre = int(np.einsum("nd,nd->n", points - points.mean(axis=0), points - points.mean(axis=0)).argmin())
    entries = np.unique(np.append(draw.permutation(n)[: beam - 1], centre)).astype(np.int32)
    edges = draw.integers(0, n, (n, min(degree, max(1, n - 1)))).astype(np.int32)
    edges = np.pad(edges, ((0, 0), (0, degree - edges.shape[1])), constant_values=-1)
    order = draw.permutation(n)
    for begin in range(0, n, _BATCH):
        own = order[begin : begin + _BATCH]
        found, _ = beam_search(points, edges, entries, points[own], beam)
        edges[own] = robust_prune(points, own, np.hstack([found, edges[own]]), degree, relaxed)
        # Each chosen neighbour gets an edge back and prunes its own list again.
        back, ahead = edges[own].ravel(), np.repeat(own, degree)
        back, ahead = back[back >= 0], ahead[back >= 0]
        if not len(back):
            continue
        gap = points[back] - points[ahead]
        by = np.lexsort((np.einsum("pd,pd->p", gap, gap), back))
        back, ahead = back[by], ahead[by]
        targets, first, count = np.unique(back, return_index=True, return_counts=True)
        nth = np.arange(len(back)) - np.repeat(first, count)
        near = nth < degree
        new = np.full((len(targets), degree), -1, np.int32)
        new[np.repeat(np.arange(len(targets)), count)[near], nth[near]] = ahead[near]
        edges[targets] = robust_prune(points, targets, np.hstack([edges[targets], new]), degree, relaxed)
    return edges, entries


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """Adds a component that makes all vectors equally long, so that nearest means largest inner product."""
    vectors = vectors / np.abs(vectors).max()
    square = np.einsum("nd,nd->n", vectors, vectors)
    scale = 1 / np.sqrt(square.max())
    rest = np.sqrt(np.maximum(1 - square * scale**2, 0))
    return np.column_stack([vectors * scale, rest]).astype(np.float32)


def _directions(queries: np.ndarray) -> np.ndarray:
    """Queries of length 1, without the added component."""
    queries = queries / np.abs(queries).max(axis=1, keepdims=True)
    queries /= np.sqrt(np.einsum("nd,nd->n", queries, queries))[:, None]
    return np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)


def _packed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["id"].to_numpy()
    return ids, table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)


def _wide_enough(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, nearest: int) -> int:
    """The narrowest beam that finds nearly all of the ``nearest`` points of the sample ``queries``.

    Zero if it would be so wide that comparing all points is cheaper, as for vectors without any clusters.
    """
    n = len(points)
    nearest = min(nearest, n)
    beam = max(2 * BEAM, 2 * nearest)
    products = queries @ points.T
    # Equally near points count as found alike.
    least = np.partition(products, n - nearest, axis=1)[:, n - nearest, None] - 1e-6
    while 8 * beam < max(n, 16 * BEAM + 1):
        found, _ = beam_search(points, edges, entries, queries, beam)
        near = np.where(found >= 0, np.take_along_axis(products, np.maximum(found, 0), axis=1), -np.inf) >= least
        if np.minimum(near.sum(axis=1), nearest).mean() >= RECALL * nearest:
            return beam
        beam *= 2
    return 0


def _all_compared(vectors: np.ndarray, queries: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's row and its ``nearest`` vectors' places, with all that are as near as the last one."""
    products = queries @ vectors.T
    return np.nonzero(products >= np.partition(products, -nearest, axis=1)[:, -nearest, None])


def _index_shard(table: pa.Table, nearest: int) -> pa.Table:
    ids, vectors = _packed(table)
    points = _lifted(vectors)
    edges, entries = build_graph(points)
    sample = np.random.default_rng(len(ids)).permutation(len(ids))[:SAMPLE]
    beam = _wide_enough(points, edges, entries, _directions(vectors[sample]), nearest)
    fields = {"ids": ids, "vectors": vectors, "edges": edges, "entries": entries}
    return pa.table({"shard": table["shard"][:1], "beam": [beam]} | {k: [v.tobytes()] for k, v in fields.items()})


def _search_shard(index: pa.Table, queries: pa.Table, nearest: int) -> pa.Table:
    empty = pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    if not len(index) or not len(queries):
        return empty
    asked, q = _packed(queries)
    graph = {k: np.frombuffer(index[k][0].as_py(), t) for k, t in (("ids", np.int64), ("vectors", np.float64), ("edges", np.int32), ("entries", np.int32))}
    n = len(graph["ids"])
    vectors = graph["vectors"].reshape(n, -1)
    beam = index["beam"][0].as_py()
    if beam:
        found, _ = beam_search(_lifted(vectors), graph["edges"].reshape(n, -1), graph["entries"], _directions(q), beam)
        i, j = np.nonzero(found >= 0)
        place = found[i, j]
    else:
        parts = [_all_compared(vectors, q[at : at + _BATCH], min(nearest, n)) for at in range(0, len(q), _BATCH)]
        i = np.concatenate([rows + at * _BATCH for at, (rows, _) in enumerate(parts)])
        place = np.concatenate([places for _, places in parts])
    score = np.einsum("pd,pd->p", q[i], vectors[place])
    order = np.lexsort((graph["ids"][place], -score, i))
    i, place, score = i[order], place[order], score[order]
    rank = np.arange(len(i)) - np.searchsorted(i, i)
    best = rank < nearest
    return pa.table({"query_id": asked[i[best]], "id": graph["ids"][place[best]], "score": score[best]})


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows as ``id`` and ``vector`` (double), without vectors that cannot be compared.

    Left out are null vectors and ids, vectors with null or non-finite components, and zero vectors.
    """
    vector = F.col(vector_column).cast("array<double>")
    whole = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & whole & F.exists("vector", lambda x: x != 0)
    )


def _with_length_class(rows: DataFrame) -> DataFrame:
    """Adds ``size``, the number of components, and ``length``, the binary logarithm of the length, rounded down.

    Components are divided by the largest one, so squares of very large and small ones stay numbers.
    """
    # Exploded, so that it is worked out once a row and not once a component.
    most = F.explode(F.array(F.array_max(F.transform("vector", F.abs)))).alias("most")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + (x / F.col("most")) * (x / F.col("most")))
    length = F.floor(F.log2("most") + F.log2(square) / 2).cast("int").alias("length")
    return rows.select("*", F.size("vector").alias("size"), most).select("*", length).drop("most")


def nearest_by_inner_product(
    rows: DataFrame, is_query: Column, nearest: int, id_column: str = "vec_id", vector_column: str = "embedding", shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """The ``nearest`` other rows of each query row by inner product, as found by the graph index.

    ``is_query`` is a condition on ``id``. Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, the inner product
    in double precision; ties go to the smaller id. Equal vectors are indexed once and all count as
    results. Vectors are compared with those of as many components. See :func:`usable_vectors` for the
    vectors that take no part.
    """
    ship_package(rows.sparkSession)
    vectors = stored(usable_vectors(rows, id_column, vector_column), "vector-graph-rows")
    # No more than ``nearest`` equal vectors and the query itself can be among the results.
    alike = Window.partitionBy("vector").orderBy("id")
    first = vectors.withColumn("nth", F.row_number().over(alike)).where(F.col("nth") <= nearest + 1)
    nodes = first.groupBy("vector").agg(F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("members"))
    nodes = stored(_with_length_class(nodes), "vector-graph-nodes")
    asked = vectors.where(is_query)
    blocks = max(1, -(-asked.count() // QUERY_ROWS))

    def index(table: pa.Table) -> pa.Table:
        return _index_shard(table, nearest + 1)

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        return _search_shard(index, queries, nearest + 1)

    # Vectors of one order of length share shards; a few very long ones would blur all others.
    groups = nodes.groupBy("size", "length").agg(F.ceil(F.count("*") / shard_rows).alias("parts"))
    groups = stored(groups, "vector-graph-shards")
    shard = F.concat_ws(":", "size", "length", "part").alias("shard")
    part = F.pmod(F.xxhash64("id"), "parts").alias("part")
    sharded = nodes.join(groups, ["size", "length"]).select("id", "vector", "size", "length", part).select("id", "vector", shard)
    fields = "shard string, beam long, ids binary, vectors binary, edges binary, entries binary"
    graphs = stored(sharded.groupBy("shard").applyInArrow(index, fields), "vector-graph-index")
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    every = groups.select("size", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    queries = asked.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.size("vector").alias("size"))
    queries = queries.join(every.select("size", shard), "size").drop("size")
    found = graphs.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest + 1)
    rows_found = found.join(nodes.select("id", "members"), "id").select("query_id", "score", F.explode("members").alias("id"))
    ranked = rows_found.where("id != query_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "id", "score")
