"""Augmented Dickey-Fuller tests of many series: does a series need differencing?"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from quillcast.session import ship_package

# Response surface for the regression with a constant (MacKinnon, 1994): the normal quantile of the
# p-value as a polynomial of the statistic, lowest power first, for statistics up to and above SPLIT.
SPLIT = -1.61
LOW_SURFACE = (2.1659, 1.4412, 0.038269)
HIGH_SURFACE = (1.7339, 0.93202, -0.12745, -0.010368)
# Statistics beyond these have a p-value of 0 or 1.
LOWEST, HIGHEST = -18.83, 2.74


def p_value(statistic: float) -> float:
    """The chance that a long random walk without drift gives a lower statistic."""
    if not LOWEST < statistic < HIGHEST:
        return 0.0 if statistic <= LOWEST else 1.0
    surface = LOW_SURFACE if statistic <= SPLIT else HIGH_SURFACE
    quantile = sum(c * statistic**i for i, c in enumerate(surface))
    return 0.5 * math.erfc(-quantile / math.sqrt(2))


def _regression(x: np.ndarray, lag: int, first: int) -> tuple[float, float, int] | None:
    """``(sum of squared residuals, statistic, rows)`` of the test regression from change ``first`` on.

    ``None`` if the regression fits exactly or has no single solution.
    """
    change = np.diff(x)
    columns = np.column_stack([x[first:-1], *(change[first - i : len(change) - i] for i in range(1, lag + 1))])
    y = change[first:]
    # The constant drops out of centred values; what is left of a constant column is rounding.
    centred = columns - columns.mean(axis=0)
    size = np.linalg.norm(centred, axis=0)
    if (size <= 1e-10 * np.linalg.norm(columns, axis=0)).any():
        return None
    q, r = np.linalg.qr(centred / size)
    if np.abs(np.diag(r)).min() < 1e-9:
        return None
    left = y - y.mean()
    projected = q.T @ left
    rest = left - q @ projected
    ssr, free = float(rest @ rest), len(y) - lag - 2
    if ssr <= 1e-20 * float(y @ y) or free < 1:
        return None
    inverse = np.linalg.inv(r)
    slope, error = inverse[0] @ projected, math.sqrt(ssr / free * (inverse[0] @ inverse[0]))
    return ssr, float(slope / error), len(y)


def augmented_dickey_fuller(x: np.ndarray) -> tuple[int, float, float] | None:
    """``(lag, statistic, p-value)`` of the test with a constant.

    The number of lagged changes is the one with the smallest information criterion, all compared
    over the same rows. ``None`` for fewer than four values and where a regression fits exactly or has
    no single solution, as for a constant series.
    """
    n = len(x)
    if n < 4:
        return None
    most = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    best = None
    for lag in range(most + 1):
        found = _regression(x, lag, most)
        if found is None:
            return None
        ssr, _, rows = found
        criterion = rows * math.log(ssr / rows) + 2 * lag
        if best is None or criterion < best[0]:
            best = criterion, lag
    found = _regression(x, best[1], best[1])
    return None if found is None else (best[1], found[1], p_value(found[1]))


def unit_root_tests(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tests each series, and its changes, for a unit root.

    ``series`` has ``keys, ds, y`` with one value a day. Returns two rows a series, ``level`` for the
    values and ``change`` for their differences, in column ``series``, with the number of values
    ``n``, ``lag``, ``statistic`` and ``p_value``. A high p-value says that differencing is needed.
    """
    ship_package(series.sparkSession)
    keys = list(keys)
    schema = StructType([
        *(series.schema[k] for k in keys), StructField("series", StringType()), StructField("n", LongType()),
        StructField("lag", IntegerType()), StructField("statistic", DoubleType()), StructField("p_value", DoubleType()),
    ])

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("ds")["y"].to_numpy(dtype=float)
        own = [pdf[k].iloc[0] for k in keys]
        rows = [(*own, name, len(x), *(augmented_dickey_fuller(x) or (None,) * 3)) for name, x in (("level", y), ("change", np.diff(y)))]
        return pd.DataFrame(rows, columns=schema.names).astype({"lag": "Int32"})

    return series.select(*keys, "ds", F.col("y").cast("double").alias("y")).groupBy(*keys).applyInPandas(test, schema)
