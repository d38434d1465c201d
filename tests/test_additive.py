"""Additive forecasts: planted trend, seasonality and holidays are recovered; bounds and reports behave."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quillcast.models import additive
from quillcast.models import additive_math as am
from quillcast.operators import series
from quillcast.plans import additive_jobs, prices

START = dt.datetime(2022, 1, 1)


def _planted(n: int = 420, seed: int = 0, holiday_days: set | None = None):
    rng = np.random.default_rng(seed)
    rows = []
    for key, slope in (("up", 0.5), ("down", -0.3)):
        for i in range(n):
            ds = START + dt.timedelta(days=i)
            y = 200.0 + slope * i + 6.0 * np.sin(2 * np.pi * i / 7) + rng.normal(0, 1.0)
            if holiday_days and ds.date() in holiday_days:
                y += 25.0
            rows.append((key, ds, float(y)))
    rows.append(("up", START + dt.timedelta(days=n), None))
    return rows


def test_planted_trend_and_weekly_season_are_recovered(spark):
    df = spark.createDataFrame(_planted(), "k string, ds timestamp_ntz, y double")
    models = additive.fit_additive(df, ["k"])
    frame = series.future_frame(df.where(F.col("y").isNotNull()), ["k"], 10)
    pred = additive.predict(models, frame, ["k"]).toPandas()
    for key, slope in (("up", 0.5), ("down", -0.3)):
        p = pred[(pred["k"] == key)].sort_values("ds")
        i = (p["ds"] - START).dt.days.to_numpy()
        truth = 200.0 + slope * i + 6.0 * np.sin(2 * np.pi * i / 7)
        assert np.sqrt(np.mean((p["yhat"].to_numpy() - truth) ** 2)) < 1.0
        assert p["weekly"].max() == pytest.approx(6.0, abs=1.0)
        assert p["yearly"].isna().all()
    assert set(pred.loc[pred["k"] == "up", "ds"]) >= {START + dt.timedelta(days=419 + 10)}


def test_spark_prediction_equals_numpy_model(spark):
    rows = _planted(120, seed=3)
    df = spark.createDataFrame(rows, "k string, ds timestamp_ntz, y double").where("k = 'up'")
    models = additive.fit_additive(df, ["k"])
    pred = additive.predict(models, df.select("k", "ds"), ["k"]).orderBy("ds").toPandas()
    up = [(r[1], r[2]) for r in rows if r[0] == "up" and r[2] is not None]
    days = np.array([(d - dt.datetime(1970, 1, 1)).days for d, _ in up], dtype=float)
    f = am.fit(days, np.array([v for _, v in up]))
    t = (days - f.d0) / f.span
    want = am.trend_scaled(t, "linear", f.k, f.m, np.array(f.changepoints), np.array(f.deltas)) * f.y_scale
    want += am.fourier(days, f.terms) @ np.array(f.betas) * f.y_scale
    got = pred["yhat"].to_numpy()[: len(want)]
    assert np.allclose(got, want, rtol=1e-9, atol=1e-7)


def test_intervals_cover_history_and_widen_ahead(spark):
    df = spark.createDataFrame(_planted(300, seed=5), "k string, ds timestamp_ntz, y double")
    models = additive.fit_additive(df, ["k"])
    frame = series.future_frame(df.where(F.col("y").isNotNull()), ["k"], 30)
    fc = additive.forecast(models, frame, ["k"], ci=0.9, draws=400).join(df, ["k", "ds"], "left").toPandas()
    assert (fc["yhat_lower"] <= fc["yhat_upper"]).all()
    hist = fc[fc["is_history"]]
    inside = ((hist["y"] >= hist["yhat_lower"]) & (hist["y"] <= hist["yhat_upper"])).mean()
    assert 0.8 <= inside <= 0.97
    up = fc[fc["k"] == "up"].sort_values("ds")
    width = (up["yhat_upper"] - up["yhat_lower"]).to_numpy()
    assert width[-1] > np.median(width[:-30])
    again = additive.forecast(models, frame, ["k"], ci=0.9, draws=400).toPandas()
    merged = again.merge(fc[["k", "ds", "yhat_lower"]], on=["k", "ds"])
    assert np.allclose(merged["yhat_lower_x"], merged["yhat_lower_y"])


def test_logistic_trend_stays_within_bounds(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(400):
        y = 10 + 80 / (1 + np.exp(-(i - 200) / 40)) + rng.normal(0, 1)
        rows.append(("s", START + dt.timedelta(days=i), float(y), 100.0, 5.0))
    df = spark.createDataFrame(rows, "k string, ds timestamp_ntz, y double, cap double, floor double")
    models, fc = additive_jobs.logistic_forecast(df, ["k"], 60, 0.95)
    out = fc.toPandas()
    assert (out["trend"] <= 100.0 + 1e-9).all() and (out["trend"] >= 5.0 - 1e-9).all()
    ahead = out[~out["is_history"]]
    assert len(ahead) == 60 and (ahead["cap"] == 100.0).all()
    hist = out[out["is_history"]].merge(df.toPandas(), on=["k", "ds"])
    assert np.sqrt(np.mean((hist["yhat"] - hist["y_y"] if "y_y" in hist else hist["yhat"] - hist["y"]) ** 2)) < 2.0


def test_planted_holiday_effect_is_recovered(spark):
    base = [dt.date(2022, 3, 1) + dt.timedelta(days=30 * j) for j in range(12)]
    holiday_days = {d for d in base} | {d + dt.timedelta(days=1) for d in base}
    df = spark.createDataFrame(_planted(400, seed=9, holiday_days=holiday_days), "k string, ds timestamp_ntz, y double")
    # Made-up calendar for the test: one holiday with a one-day window after it.
    cal_rows = [("Test Day", d, "made-up", 0, 1) for d in base]
    holidays = spark.createDataFrame(cal_rows, "holiday string, ds date, region string, lower_window int, upper_window int")
    cal = additive.holiday_calendar(holidays)
    assert cal.count() == 24
    models = additive.fit_additive(df, ["k"], calendar=cal)
    pred = additive.predict(models, df.select("k", "ds"), ["k"]).toPandas()
    on = pred[pred["ds"].dt.date.isin(holiday_days)]
    off = pred[~pred["ds"].dt.date.isin(holiday_days)]
    assert on["holidays"].mean() == pytest.approx(25.0, abs=3.0)
    assert off["holidays"].abs().max() < 1e-9


def test_report_runs_are_published_without_deleting(spark, tmp_path):
    df = spark.createDataFrame(_planted(60, seed=11), "k string, ds timestamp_ntz, y double").where(F.col("y").isNotNull())
    _, fc = additive_jobs.linear_forecast(df, ["k"], 5, 0.9)
    tables = additive_jobs.report_tables(df, fc, ["k"])
    root = str(tmp_path / "report")
    first = additive_jobs.publish_report(spark, tables, root).toPandas()
    second = additive_jobs.publish_report(spark, tables, root).toPandas()
    assert list(first["table"]) == additive_jobs.REPORT_TABLES
    assert first["path"].iloc[0] != second["path"].iloc[0]
    latest = additive_jobs.latest_report(spark, root, "future_only").count()
    assert latest == 2 * 6
    assert spark.read.parquet(first["path"].iloc[0]).count() == first["rows"].iloc[0]


def test_forecast_check_scores_both_parts_of_every_series(spark, odd):
    found = additive_jobs.additive_forecast_check(spark, odd).toPandas()
    days = prices.clean_price_series(spark, odd).groupBy("venue", "symbol").count().toPandas()
    assert len(found) == len(days)
    both = found.merge(days, on=["venue", "symbol"])
    assert (both.n_train == np.floor(0.9 * both["count"])).all() and (both.n_train + both.n_test == both["count"]).all()
    assert (found.train_mse.notna() == (found.n_train >= 2)).all() and (found.train_r2.notna() == (found.n_train >= 2)).all()
    assert (found.test_r2.notna() == ((found.n_train >= 2) & (found.n_test >= 2))).all()
    assert found.train_r2[found.n_train >= 30].min() > -0.05


@pytest.mark.parametrize(
    ("last", "frequency", "expected"),
    [
        ("2025-01-31", "ME", ["2025-02-28", "2025-03-31"]), ("2025-01-30", "ME", ["2025-01-31", "2025-02-28"]),
        ("2025-01-01", "MS", ["2025-02-01", "2025-03-01"]), ("2025-01-05", "W", ["2025-01-12", "2025-01-19"]),
        ("2025-01-04", "W", ["2025-01-05", "2025-01-12"]), ("2024-12-31", "D", ["2025-01-01", "2025-01-02"]),
    ],
)
def test_steps_of_each_frequency(spark, last, frequency, expected):
    history = spark.createDataFrame([("a", dt.datetime.fromisoformat(last))], "k string, ds timestamp_ntz")
    frame = series.future_frame(history, ["k"], 2, frequency).where("not is_history").orderBy("ds")
    assert [str(r.ds) for r in frame.collect()] == [f"{d} 00:00:00" for d in expected]


def test_outlook_of_stored_series(spark, odd):
    found = additive_jobs.price_outlook_job(spark, odd).toPandas()
    n = prices.clean_price_series(spark, odd).select("venue", "symbol").distinct().count()
    assert len(found) == 36 * n and not found.duplicated(["venue", "symbol", "frequency", "ds"]).any()
    known = found.dropna()
    assert (known[["yhat", "yhat_lower", "yhat_upper"]] >= 0).all().all()
    assert (known.yhat_lower <= known.yhat + 1e-9).all() and (known.yhat <= known.yhat_upper + 1e-9).all()
    assert (known.groupby(["venue", "symbol", "ds"]).yhat.nunique() == 1).all()


def test_bounds_cover_unseen_days_of_noisy_lines(spark, tmp_path):
    # Made-up bars: straight lines with noise, a series too short to fit, and one of a single day.
    rng = np.random.default_rng(3)
    closes = {f"L{i}-USD": 100 + i + 0.2 * np.arange(220) + rng.normal(size=220) for i in range(20)} | {"TWO-USD": [1.0, 2.0], "ONE-USD": [5.0]}
    days = np.datetime64("2025-01-01") + np.arange(220)
    rows = [("x", s, f"{d}T23:59:59.999Z", float(c), "f") for s, y in closes.items() for d, c in zip(days, y)]
    bars = spark.createDataFrame(rows, "venue string, symbol string, time_close string, close double, source_file string")
    bars.withColumn("loaded_at", F.lit("2026-01-01").cast("timestamp_ntz")).write.parquet(f"{tmp_path}/price_bars.parquet")
    found = {r.symbol: r for r in additive_jobs.forecast_coverage_check(spark, str(tmp_path)).collect()}
    assert set(found) == set(closes)
    assert tuple(found["TWO-USD"])[2:] == (1, 1, None, None, None) and tuple(found["ONE-USD"])[2:] == (0, 1, None, None, None)
    lines = [r for s, r in found.items() if s[0] == "L"]
    assert all((r.n_train, r.n_test) == (198, 22) and r.coverage == pytest.approx(1 - (r.below + r.above) / 22) for r in lines)
    assert 0.8 <= np.mean([r.coverage for r in lines]) < 1


def test_forecasts_from_month_ends_know_only_earlier_days(spark):
    first = dt.datetime(2024, 1, 1)
    rows = [("a", first + dt.timedelta(days=i), 5.0 + i + 3.0 * float(np.sin(i))) for i in range(160) if i % 11]
    rows += [("short", first + dt.timedelta(days=i), 1.0) for i in range(35)]
    series = spark.createDataFrame(rows, "k string, ds timestamp_ntz, y double")
    made = additive.forecast_from_month_ends(series, ["k"]).toPandas()
    assert set(made["k"]) == {"a"}
    assert sorted(set(made["origin"].astype(str))) == ["2024-02-29", "2024-03-31", "2024-04-30", "2024-05-31"]
    for origin, part in made.groupby("origin"):
        known = series.where((series.k == "a") & (series.ds <= dt.datetime.combine(origin, dt.time())))
        models = additive.fit_additive(known, ["k"])
        ahead = [("a", dt.datetime.combine(origin, dt.time()) + dt.timedelta(days=int(d))) for d in sorted(part["days_ahead"])]
        want = additive.predict(models, spark.createDataFrame(ahead, "k string, ds timestamp_ntz"), ["k"]).orderBy("ds").toPandas()
        part = part.sort_values("days_ahead")
        assert np.allclose(part["yhat"], want["yhat"])
        actual = {r[1]: r[2] for r in rows if r[0] == "a"}
        assert list(part["y"]) == [actual[d] for _, d in ahead]
        assert set(part["last"]) == {max((d, v) for d, v in actual.items() if d <= dt.datetime.combine(origin, dt.time()))[1]}


def test_a_rising_line_is_forecast_better_than_by_its_last_value(spark):
    rows = [("a", dt.datetime(2023, 1, 1) + dt.timedelta(days=i), 100.0 + 0.5 * i) for i in range(250)]
    series = spark.createDataFrame(rows, "k string, ds timestamp_ntz, y double")
    far = additive.forecast_from_month_ends(series, ["k"]).where("days_ahead = 12").toPandas()
    assert (far["yhat"] - far["y"]).abs().mean() < (far["last"] - far["y"]).abs().mean()


def test_fits_that_take_their_steps_together_equal_single_ones(monkeypatch):
    draw = np.random.default_rng(5)
    series_ = [{"days": np.arange(n, dtype=float), "y": 50 + np.cumsum(draw.normal(0, 1, n))} for n in (1, 3, 20, 60, 200, 400)]
    upper = {"growth": "logistic", "cap": np.full(90, 200.0), "floor": np.zeros(90)}
    series_.append({"days": np.arange(90, dtype=float), "y": 80 + np.cumsum(draw.normal(0, 1, 90)), **upper})
    single = [am.fit(**s) for s in series_]
    calls, solve = [], np.linalg.solve
    monkeypatch.setattr(np.linalg, "solve", lambda a, b: calls.append(a.shape) or solve(a, b))
    together = list(am.fit_many(series_))
    n_together = len(calls)
    for s in series_:
        am.fit(**s)
    assert n_together < 0.6 * (len(calls) - n_together)
    for one, other in zip(single, together, strict=True):
        assert (one.status, one.n, one.changepoints) == (other.status, other.n, other.changepoints)
        np.testing.assert_allclose([one.k, one.m, one.sigma, *one.deltas, *one.betas], [other.k, other.m, other.sigma, *other.deltas, *other.betas], rtol=1e-5, atol=1e-7)


@pytest.mark.parametrize("low, high", [(0.025, 0.025), (0.0, 0.0), (0.25, 0.1)])
def test_outer_noise_is_that_of_all_draws(low, high):
    draws, count = 400, 700
    below, above, some = am._noise(np.random.default_rng(3), draws, count, low, high, np.array([5, 699]))
    values = np.random.default_rng(3).standard_normal((draws, count))
    order = np.sort(values, axis=0)
    first, last = int(low * (draws - 1)), draws - 1 - int(high * (draws - 1))
    assert np.array_equal(below, order[[first, first + 1]])
    assert np.array_equal(above, order[[last, last - 1]])
    assert np.array_equal(some, values[:, [5, 699]])


def test_bounds_need_no_table_of_all_draws():
    days = np.linspace(0.0, 1.0, 2000)
    none = np.zeros(0)
    tracemalloc.start()
    lower, upper = am.simulate_bounds(days, "linear", 1.0, 0.0, none, none, 0.1, 2.0, np.zeros(2000), None, None, 0.95, 1000, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * 1000 * 2000  # bytes of the table
    assert np.mean(upper - lower) == pytest.approx(2 * 1.96 * 0.1 * 2.0, rel=0.02)


def test_series_are_put_together_from_batches():
    rows = pd.DataFrame({"venue": ["a"] * 5 + [None] * 3 + ["b"], "symbol": ["x"] * 3 + ["y"] * 6, "n": range(9)})
    for size in (1, 2, 4, 9):
        batches = (rows[i : i + size] for i in range(0, len(rows), size))
        found = [part["n"].tolist() for part in additive.each_series(batches, ["venue", "symbol"])]
        assert found == [[0, 1, 2], [3, 4], [5, 6, 7], [8]]


def test_forecast_and_predict_agree(spark):
    days = pd.date_range("2024-01-01", periods=30).to_pydatetime()
    rows = [(key, day, float(i + key)) for key in range(3) for i, day in enumerate(days)]
    df = spark.createDataFrame(rows, "key int, ds timestamp_ntz, y double")
    models = additive.fit_additive(df, ["key"])
    forecast = additive.forecast(models, df.select("key", "ds"), ["key"])
    plain = additive.predict(models, df.select("key", "ds"), ["key"])
    both = forecast.join(plain.select("key", "ds", F.col("yhat").alias("plain")), ["key", "ds"])
    assert both.where("abs(yhat - plain) < 1e-9 and yhat_lower <= yhat and yhat <= yhat_upper").count() == 90


def test_saturating_fits_evaluate_coefficients_once(monkeypatch):
    days = np.arange(300.0)
    y = 10 + 80 / (1 + np.exp(-(days - 150) / 30)) + np.random.default_rng(2).normal(0, 1, 300)
    curves, steps, exp, gram = [], [], np.exp, am._gram
    monkeypatch.setattr(np, "exp", lambda *a, **k: curves.append(1) or exp(*a, **k))
    monkeypatch.setattr(am, "_gram", lambda *a: steps.append(1) or gram(*a))
    fit = am.fit(days, y, "logistic", np.full(300, 95.0), np.full(300, 5.0))
    assert fit.status == "ok" and len(steps) > 3
    assert len(curves) < 3 * len(steps)
