"""Interleaves documents of several sources so that every prefix keeps to target weights.

Sources advance in blocks of documents. By proportionate fairness, block ``j`` of a source with
share ``w`` may start at time ``floor(j / w)`` and must be over by ``ceil((j + 1) / w)``. Serving the
released block with the earliest deadline meets every deadline, so at any time no source is a whole
block ahead of or behind its share.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents that a source contributes at a time.
BLOCK_ROWS = 32
#: Documents, roughly, that are ranked together within a source.
BUCKET_ROWS = 2_000
#: Slots in a timetable up to which it is sent to every executor.
BROADCAST_SLOTS = 1_000_000


def fair_slots(parts: Mapping[str | None, int]) -> dict[str | None, list[int]]:
    """The slots of each source in one period of ``sum(parts)`` slots, in which it gets ``parts`` blocks.

    The schedule repeats after a period, because every source is then exactly at its share.
    """
    period = sum(parts.values())
    names = list(parts)
    waiting = [(0, i, 0) for i in range(len(names))]  # release time, source, block
    ready: list[tuple[int, int, int]] = []  # deadline, source, block
    slots: dict[str | None, list[int]] = {name: [] for name in names}
    for now in range(period):
        while waiting and waiting[0][0] <= now:
            _, i, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * period // parts[names[i]]), i, block))
        _, i, block = heapq.heappop(ready)
        slots[names[i]].append(now)
        if block + 1 < parts[names[i]]:
            heapq.heappush(waiting, ((block + 1) * period // parts[names[i]], i, block + 1))
    return slots


def schedule(parts: Mapping[str | None, int], blocks: Mapping[str | None, int]) -> list[tuple]:
    """When each source's blocks run, as one row for each source and phase.

    A phase ends when a source has no block left; the others then share its part by their own
    weights. Rows are (source, first block, end block, first slot, period, slots in a period).
    """
    done = dict.fromkeys(blocks, 0)
    start, rows = 0, []
    while active := {s: parts[s] for s in blocks if done[s] < blocks[s]}:
        slots, period = fair_slots(active), sum(active.values())
        lasts = ((blocks[s] - done[s] - 1, s) for s in active)
        length = 1 + min(last // active[s] * period + slots[s][last % active[s]] for last, s in lasts)
        rounds, rest = divmod(length, period)
        for s in active:
            ran = rounds * active[s] + sum(slot < rest for slot in slots[s])
            if ran:
                rows.append((s, done[s], done[s] + ran, start, period, slots[s]))
            done[s] += ran
        start += length
    return rows


def flattened_weights(counts: Mapping[str | None, int], power: float = 0.5, parts: int = 1_000) -> dict[str | None, int]:
    """Whole-number target weights that grow as a power below one of each source's size.

    Small sources get more than their natural share. The weights add up to about ``parts``; every
    source gets 1 at least.
    """
    total = sum(n**power for n in counts.values())
    return {s: max(1, round(parts * n**power / total)) for s, n in counts.items()}


def source_counts(docs: DataFrame) -> dict[str | None, int]:
    """Documents by ``source``: one row for each source that the mixture names."""
    return {r["source"]: r["n"] for r in docs.groupBy("source").agg(F.count("*").alias("n")).collect()}


def interleave_sources(
    docs: DataFrame, weights: Mapping[str | None, int] | None = None, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Gives every document its ``position`` in a mixture of sources by target weights.

    ``weights`` are whole numbers by ``source``; sources without one get 1, and without ``weights``
    :func:`flattened_weights` of the sizes count. Null is a source of its own. Every document gets
    one position (long, unique; numbers are left out where a source's last block is short). Within
    a source the order is that of a hash of ``doc_id``, so equal ids are neighbours. Returns all
    columns and ``position``, which replaces a column of that name.
    """
    counts = source_counts(docs)
    if weights is None:
        weights = flattened_weights(counts)
    parts = {s: weights.get(s, 1) for s in counts}
    if any(p < 1 for p in parts.values()):
        raise ValueError("target weights must be whole numbers of 1 or more")
    rows = schedule(parts, {s: -(-n // block_rows) for s, n in counts.items()})
    # Join keys without nulls, so that Spark matches them by plain equality and keeps the partitioning.
    fields = "_name string, _none boolean, _first long, _end long, _start long, _period long, _slots array<long>"
    timetable = docs.sparkSession.createDataFrame([(s or "", s is None, *rest) for s, *rest in rows], fields)
    if sum(len(slots) for *_, slots in rows) <= BROADCAST_SLOTS:
        timetable = F.broadcast(timetable)

    # A source of any size is ranked in buckets by a hash, each after the rows of those before it.
    buckets = -(-sum(counts.values()) // BUCKET_ROWS) or 1
    kept = [c for c in docs.columns if c != "position"]
    hashed = docs.select(
        *kept, F.coalesce("source", F.lit("")).alias("_name"), F.col("source").isNull().alias("_none"), F.xxhash64("doc_id").alias("_hash")
    ).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    ahead = Window.partitionBy("_name", "_none").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hashed.groupBy("_name", "_none", "_bucket").agg(F.count("*").alias("_n"))
    offsets = offsets.select("_name", "_none", "_bucket", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_ahead"))
    # Whole rows are shuffled once, for the ranking; both joins leave them where they are.
    within = Window.partitionBy("_name", "_none", "_bucket").orderBy("_hash", "doc_id")
    ranked = hashed.withColumn("_rank", F.row_number().over(within) - 1).join(offsets, ["_name", "_none", "_bucket"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_ahead"))
    block = F.floor(F.col("_rank") / block_rows)
    timed = ranked.join(timetable, ["_name", "_none"]).where((block >= F.col("_first")) & (block < F.col("_end")))
    nth = block - F.col("_first")
    share = F.size("_slots")
    slot = F.col("_start") + F.floor(nth / share) * F.col("_period") + F.get("_slots", nth % share)
    return timed.select(*kept, (slot * block_rows + F.col("_rank") % block_rows).alias("position"))


def in_mixture_order(mixed: DataFrame) -> DataFrame:
    """Drops ``position`` and lays the rows out by it, so that written files follow each other in order."""
    tasks = int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = mixed.agg(F.max("position")).first()[0] or 0
    part = F.floor(F.col("position") * tasks / (last + 1)).cast("int")
    return mixed.repartitionById(tasks, part).sortWithinPartitions("position").drop("position")
