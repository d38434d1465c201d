"""Contiguous shards of nearly equal size, by prefix sums over blocks of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillcast.llm.storage import stored


def ordered_blocks(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``block``: numbers of consecutive ranges of rows in the given order.

    The ranges are Spark's range partitions. They are stored, so that later steps see the same ones.
    Rows that are equal in all of ``order`` share a block.
    """
    ranged = rows.repartitionByRange(*order)
    return stored(ranged.withColumn("block", F.spark_partition_id()), "byte-shard-blocks")


def contiguous_shards(rows: DataFrame, size: str, block: list[str], order: list[str], shards: int) -> DataFrame:
    """Cuts ordered rows into ``shards`` runs whose sums of ``size`` are as near equal as rows allow.

    The order is that of the ``block`` columns, then of the ``order`` columns within a block. Only
    the totals of the blocks are added up in one place. A row belongs to the shard in which its
    middle byte lies when the whole is cut at equal targets, so a shard misses its target by at
    most half a row at either end.

    Returns all columns and ``shard`` (from 0) and ``position`` (long, gapless from 0 over all
    shards), which replace columns of these names. Null sizes count as 0. If all sizes are 0, all
    rows are in shard 0.
    """
    sized = F.coalesce(F.col(size).cast("long"), F.lit(0))
    totals = rows.groupBy(*block).agg(F.sum(sized).alias("_bytes"), F.count("*").alias("_rows"))
    ahead = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    totals = totals.select(
        *[F.col(b).alias(f"_at{i}") for i, b in enumerate(block)],
        F.coalesce(F.sum("_bytes").over(ahead), F.lit(0)).alias("_bytes_ahead"),
        F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_rows_ahead"),
        F.greatest(F.sum("_bytes").over(whole), F.lit(1)).alias("_total"),
    )
    same: Column = F.lit(True)
    for i, b in enumerate(block):
        same = same & F.col(b).eqNullSafe(F.col(f"_at{i}"))
    within = Window.partitionBy(*block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # Twice the middle of the row, so that it stays a whole number.
    middle = 2 * (F.col("_bytes_ahead") + F.sum(sized).over(within)) - sized
    shard = F.least(F.floor(middle / 2 / F.col("_total") * shards), F.lit(shards - 1)).cast("int")
    position = F.col("_rows_ahead") + F.count(F.lit(1)).over(within) - 1
    kept = [c for c in rows.columns if c not in ("shard", "position")]
    return rows.join(totals, same).select(*kept, shard.alias("shard"), position.alias("position"))


def with_slots(placed: DataFrame) -> DataFrame:
    """Adds ``slot``, a row's place within its shard from 0, to the result of :func:`contiguous_shards`."""
    placed = stored(placed, "byte-shards")
    first = placed.groupBy("shard").agg(F.min("position").alias("_first"))  # one row a shard
    return placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("position") - F.col("_first")).drop("_first")
