"""Closed forms, partition independence and differential checks against pandas and NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quillcast.models import additive
from quillcast.operators import distribution, series

START = dt.datetime(2023, 1, 1)


def _frame(spark, values: dict[str, list[float]]):
    rows = [(k, START + dt.timedelta(days=i), float(v)) for k, vs in values.items() for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, "k string, ds timestamp_ntz, y double")


def test_components_sum_to_the_point_forecast(spark):
    rng = np.random.default_rng(3)
    df = _frame(spark, {"a": list(50 + np.arange(800) * 0.1 + 3 * np.sin(np.arange(800) * 2 * np.pi / 7) + rng.normal(0, 1, 800))})
    models = additive.fit_additive(df, ["k"])
    pred = additive.predict(models, series.future_frame(df, ["k"], 5), ["k"]).toPandas()
    parts = pred[["trend", "weekly", "yearly", "daily", "holidays"]].fillna(0.0).sum(axis=1)
    assert np.allclose(parts, pred["yhat"])
    long = additive.components(additive.predict(models, df.select("k", "ds"), ["k"]), ["k"])
    assert set(r["component"] for r in long.select("component").distinct().collect()) == {"trend", "weekly", "yearly"}


def test_pct_change_matches_pandas(spark):
    vals = [10.0, None, 12.0, 0.0, 5.0, None, None, 6.0]
    df = _frame(spark, {"a": [v if v is not None else float("nan") for v in vals]}).withColumn(
        "y", F.when(F.isnan("y"), None).otherwise(F.col("y"))
    )
    got = series.pct_change(df, ["k"]).orderBy("ds").toPandas()
    s = pd.Series(vals, dtype=float).ffill()
    want = (s.pct_change(fill_method=None) * 100).replace([np.inf, -np.inf], np.nan).dropna()
    assert np.allclose(got["r"].to_numpy(), want.to_numpy())


def test_histogram_matches_numpy(spark):
    values = np.random.default_rng(5).normal(size=500)
    df = spark.createDataFrame([("a", float(v)) for v in values], "k string, r double")
    got = distribution.histogram(df, ["k"], "r", 50).orderBy("bin").toPandas()
    counts, _ = np.histogram(values, bins=50)
    assert list(got["count"]) == list(counts)


def test_density_adds_up_curves_and_not_rows(spark):
    draw = np.random.default_rng(8)
    values = {key: draw.normal(size=n) for key, n in (("a", 3000), ("b", 700), ("few", 2))}
    rows = [(key, float(v)) for key, vs in values.items() for v in vs] + [("one", 1.0), ("a", None), (None, 2.0)]
    table = spark.createDataFrame(rows, "k string, r double").repartition(4)
    found = distribution.kde(table, ["k"], points=40)
    # A row for each value and point would make the work many times the table.
    assert "Generate explode(" not in found._jdf.queryExecution().optimizedPlan().toString()
    found = found.toPandas()
    assert set(found["k"]) == set(values)
    for key, part in found.groupby("k"):
        part, v = part.sort_values("point"), values[key]
        width = np.std(v, ddof=1) * len(v) ** -0.2
        x = np.linspace(v.min(), v.max(), 40)
        want = np.exp(-(((x[:, None] - v) / width) ** 2) / 2).sum(axis=1) / (len(v) * width * np.sqrt(2 * np.pi))
        assert list(part["point"]) == list(range(1, 41))
        np.testing.assert_allclose(part["x"], x, atol=1e-12)
        np.testing.assert_allclose(part["density"], want, rtol=1e-9)
