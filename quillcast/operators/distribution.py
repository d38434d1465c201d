"""Distribution summaries of a value per series: histogram, Gaussian density and box plot.

All three join small per-series statistics back to the values. Histogram and box plot aggregate
with built-in expressions. For the density, each task adds up the curves of its own values in NumPy
and hands over one curve per series, so no row is made for a value and point, and no task needs
all values of a series.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from quillcast.session import ship_package

#: Values whose curves are computed at once.
CURVES_AT_ONCE = 512


def _stats(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    v = F.col(value)
    return values.groupBy(*keys).agg(
        F.count(v).alias("_n"), F.min(v).alias("_lo"), F.max(v).alias("_hi"), F.stddev_samp(v).alias("_s")
    )


def histogram(values: DataFrame, keys: Sequence[str], value: str = "r", bins: int = 50) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max, the last bin closed, empty bins kept.

    When min equals max every value falls in bin 1.
    """
    nb = int(bins)
    stats = _stats(values, keys, value).where(F.col("_n") > 0)
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(nb))
    stats = stats.select(*keys, "_lo", w.alias("_w"))
    raw = F.floor((F.col(value) - F.col("_lo")) / F.col("_w")) + 1
    b = F.when(F.col("_w") > 0, F.least(F.greatest(raw, F.lit(1)), F.lit(nb))).otherwise(F.lit(1)).cast("int")
    counts = (
        values.where(F.col(value).isNotNull())
        .join(stats, list(keys), "inner")
        .groupBy(*keys, b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    grid = stats.select(*keys, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(nb))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left")
    return out.select(
        *keys,
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lo_edge"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("hi_edge"),
        F.coalesce(F.col("_c"), F.lit(0)).cast("bigint").alias("count"),
    )


def _curve_sum(v: np.ndarray, x: np.ndarray, width: float) -> np.ndarray:
    """``exp(-z^2 / 2)`` at each point of ``x``, summed over the values, with ``z = (x - v) / width``."""
    total = np.zeros(len(x))
    for start in range(0, len(v), CURVES_AT_ONCE):
        z = (x - v[start : start + CURVES_AT_ONCE, None]) / width
        total += np.exp(z * z / -2.0).sum(axis=0)
    return total


def kde(values: DataFrame, keys: Sequence[str], value: str = "r", points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian density on ``points`` evenly spaced points from min to max, ends included.

    Bandwidth ``s * n^(-1/5)`` (Scott's rule, s the sample deviation). ``scaled`` multiplies the
    density by ``n * (max - min) / bins`` to overlay a histogram of ``bins`` bins. Series with
    fewer than two values or zero deviation are left out.
    """
    npts = int(points)
    stats = _stats(values, keys, value).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.select(
        *keys, "_n", "_lo", "_hi", (F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))).alias("_bw")
    )
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(npts - 1))
    keys = list(keys)
    joined = values.where(F.col(value).isNotNull()).join(stats, keys, "inner")
    rows = joined.select(*keys, F.col(value).cast("double").alias("_v"), "_lo", "_bw", step.alias("_step"))
    schema = StructType([*[rows.schema[k] for k in keys], StructField("_curve", ArrayType(DoubleType()))])

    def curves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for _, part in batch.groupby(keys, sort=False, dropna=False):
                first = part.iloc[0]
                x = first["_lo"] + np.arange(npts) * first["_step"]
                found.append([*first[keys], _curve_sum(part["_v"].to_numpy(), x, first["_bw"])])
            yield pd.DataFrame(found, columns=schema.names)

    ship_package(values.sparkSession)
    # Sorted, a series is in few batches of a task.
    parts = rows.sortWithinPartitions(*keys).mapInPandas(curves, schema)
    placed = parts.select(*keys, F.posexplode("_curve").alias("_at", "_part"))
    sums = placed.groupBy(*keys, (F.col("_at") + 1).alias("point")).agg(F.sum("_part").alias("_k"))
    norm = F.lit(math.sqrt(2 * math.pi))
    out = sums.join(stats, keys, "inner")
    x_out = F.col("_lo") + (F.col("point") - 1) * ((F.col("_hi") - F.col("_lo")) / F.lit(float(npts - 1)))
    density = F.col("_k") / F.col("_n") / (F.col("_bw") * norm)
    return out.select(
        *keys,
        F.col("point").cast("int").alias("point"),
        x_out.alias("x"),
        density.alias("density"),
        (density * F.col("_n") * (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))).alias("scaled"),
    )


def box_summary(values: DataFrame, keys: Sequence[str], value: str = "r", whisker: float = 1.5, approximate: bool = False):
    """Box-plot numbers per series and the outlier rows.

    Quartiles are linearly interpolated (position ``p * (n - 1)``); whiskers are the furthest
    values within ``whisker`` interquartile ranges, never inside the box. ``approximate`` uses
    ``percentile_approx`` instead of the exact, group-buffering ``percentile``.

    Returns ``(summary, outliers)``.
    """
    v = F.col(value)
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    q = F.percentile_approx(v, probs, 100000) if approximate else F.percentile(v, probs)
    quart = values.groupBy(*keys).agg(F.count(v).alias("n"), q.alias("_q")).where(F.col("n") > 0)
    quart = quart.select(
        *keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select("*", (F.col("q1") - whisker * iqr).alias("_lf"), (F.col("q3") + whisker * iqr).alias("_hf"))
    # Values below the low whisker are exactly those below the low fence (and likewise above),
    # so one pass over the joined values gives both whiskers and the outlier count.
    joined = values.where(v.isNotNull()).join(fences, list(keys), "inner")
    is_out = (v < F.col("_lf")) | (v > F.col("_hf"))
    reach = joined.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lf"), v)).alias("_lw"),
        F.max(F.when(v <= F.col("_hf"), v)).alias("_hw"),
        F.count_if(is_out).cast("bigint").alias("outliers"),
    )
    summary = fences.join(reach, list(keys), "inner").select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        F.least(F.coalesce(F.col("_lw"), F.col("q1")), F.col("q1")).alias("low_whisker"),
        F.greatest(F.coalesce(F.col("_hw"), F.col("q3")), F.col("q3")).alias("high_whisker"),
        "outliers",
    )
    outliers = joined.where(is_out).drop("n", "q1", "median", "q3", "_lf", "_hf")
    return summary, outliers
