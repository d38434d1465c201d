"""Saturation bounds for logistic trends: caller-supplied, carried forward or automatic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def auto_bounds(series: DataFrame, keys: Sequence[str], spread: float = 2.0) -> DataFrame:
    """``cap = max + spread * s`` and ``floor = min - spread * s``, s the sample deviation.

    Series with fewer than two values are left out.
    """
    stats = series.groupBy(*keys).agg(
        F.count("y").alias("_n"), F.stddev_samp("y").alias("sd"), F.max("y").alias("_hi"), F.min("y").alias("_lo")
    )
    return stats.where(F.col("_n") >= 2).select(
        *keys,
        "sd",
        (F.col("_hi") + F.lit(spread) * F.col("sd")).alias("cap"),
        (F.col("_lo") - F.lit(spread) * F.col("sd")).alias("floor"),
    )


def daily_bounds(bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One bound row per series and day: the largest non-null cap and floor among repeats."""
    return bounds.groupBy(*keys, "ds").agg(F.max("cap").alias("cap"), F.max("floor").alias("floor"))


def attach_bounds(series: DataFrame, bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``cap`` and ``floor`` matched on series and day; null where no bound row matches."""
    return series.join(daily_bounds(bounds, keys), [*keys, "ds"], "left")


def inverted_bounds(with_bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Series whose floor exceeds the cap on some day, with the count and first such day."""
    bad = with_bounds.where(F.col("floor") > F.col("cap"))
    return bad.groupBy(*keys).agg(F.count(F.lit(1)).alias("days"), F.min("ds").alias("first_ds"))


def carry_last_bounds(bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each series' bound row on its latest day (larger cap, then floor, on ties; nulls lowest)."""
    order = F.struct(F.col("ds"), F.col("cap"), F.col("floor"))
    last = bounds.groupBy(*keys).agg(F.max(order).alias("_b"))
    return last.select(
        *keys, F.col("_b.ds").alias("last_ds"), F.col("_b.cap").alias("cap"), F.col("_b.floor").alias("floor")
    )
