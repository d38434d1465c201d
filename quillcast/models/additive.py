"""Additive trend-seasonality forecasts over many series.

* :func:`fit_additive` fits the series of each task, several at a time, with the NumPy kernels of
  :mod:`quillcast.models.additive_math` and returns a **model table**, one row per series holding
  its trend parameters, Fourier terms and holiday terms.
* :func:`predict` evaluates the model table at any timestamps with built-in expressions only
  (``zip_with``, ``aggregate``, ``sin``, ``cos``), so point forecasts and components stay in
  the JVM and scale with the requested rows.
* :func:`forecast` evaluates each model once for all its timestamps and adds simulated interval
  bounds, one grouped pandas call per series, seeded by the series key so reruns agree.

A series' largest task input is its own history, one row per timestamp. Series are spread
over tasks by key before fitting, because the cost is CPU per series, not bytes.
"""

from __future__ import annotations

import datetime as dt
import math
import zlib
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from quillcast.models import additive_math as am
from quillcast.session import ship_package

COMPONENTS = ["weekly", "yearly", "daily"]
EPOCH = dt.datetime(1970, 1, 1)


def epoch_days(ds: Column) -> Column:
    """Fractional days since 1970-01-01 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), ds) / F.lit(86_400_000_000.0)


def _days(series: pd.Series) -> np.ndarray:
    times = series if series.dtype.kind == "M" else pd.to_datetime(series)
    return ((times - pd.Timestamp(EPOCH)) / pd.Timedelta(days=1)).to_numpy(dtype=float)


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """``holiday, offset, day``: every day each holiday's window covers, from ``ds`` and its window."""
    offsets = F.sequence(F.least("lower_window", "upper_window"), F.greatest("lower_window", "upper_window"))
    spread = holidays.where(F.col("ds").isNotNull() & F.col("holiday").isNotNull()).select(
        "holiday", F.col("ds").cast("date").alias("_d"), F.explode(offsets).alias("offset")
    )
    return spread.select("holiday", F.col("offset").cast("int").alias("offset"), F.date_add("_d", F.col("offset")).alias("day")).distinct()


def _with_events(data: DataFrame, calendar: DataFrame) -> DataFrame:
    """Adds ``_events`` to each row: the holidays of its day, each with all its days in the calendar."""
    days = calendar.groupBy("holiday", "offset").agg(F.sort_array(F.collect_set("day")).alias("days"))
    named = calendar.join(days, ["holiday", "offset"])
    by_day = named.groupBy("day").agg(F.collect_set(F.struct("holiday", "offset", "days")).alias("_events"))
    return data.join(by_day, F.col("ds").cast("date") == F.col("day"), "left").drop("day")


def each_series(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of one series after the other, from batches in which series follow each other."""
    parts: list[pd.DataFrame] = []
    for batch in batches:
        for _, rows in batch.groupby(keys, sort=False, dropna=False):
            if parts:
                before, now = parts[-1][keys].iloc[-1], rows[keys].iloc[0]
                if not ((before == now) | (before.isna() & now.isna())).all():
                    yield pd.concat(parts, ignore_index=True)
                    parts = []
            parts.append(rows)
    if parts:
        yield pd.concat(parts, ignore_index=True)


def model_schema(df: DataFrame, keys: Sequence[str]) -> StructType:
    return StructType(
        [df.schema[k] for k in keys]
        + [
            StructField("status", StringType()), StructField("growth", StringType()), StructField("n", LongType()),
            StructField("d0", DoubleType()), StructField("span", DoubleType()), StructField("y_scale", DoubleType()),
            StructField("trend_k", DoubleType()), StructField("trend_m", DoubleType()),
            StructField("changepoints", ArrayType(DoubleType())), StructField("deltas", ArrayType(DoubleType())),
            StructField("sigma", DoubleType()),
            StructField("term_component", ArrayType(StringType())), StructField("term_period", ArrayType(DoubleType())),
            StructField("term_harmonic", ArrayType(IntegerType())), StructField("term_fn", ArrayType(StringType())),
            StructField("term_beta", ArrayType(DoubleType())),
            StructField("holiday_name", ArrayType(StringType())), StructField("holiday_offset", ArrayType(IntegerType())),
            StructField("holiday_beta", ArrayType(DoubleType())), StructField("holiday_days", ArrayType(ArrayType(DateType()))),
            StructField("first_ds", TimestampNTZType()), StructField("last_ds", TimestampNTZType()),
        ]
    )


#: Model rows that a fitting task hands over at once.
MODELS_AT_ONCE = 100


def fit_additive(
    series: DataFrame, keys: Sequence[str], growth: str = "linear", calendar: DataFrame | None = None,
) -> DataFrame:
    """Fits one additive model per series of ``keys, ds, y`` (plus ``cap, floor`` for logistic).

    ``calendar`` (from :func:`holiday_calendar`) adds one indicator term per holiday and window
    offset that occurs in the series' history. Returns the model table.
    """
    keys = list(keys)
    ship_package(series.sparkSession)
    cols = [*keys, "ds", F.col("y").cast("double").alias("y")]
    if growth == "logistic":
        cols += [F.col("cap").cast("double").alias("cap"), F.col("floor").cast("double").alias("floor")]
    data = series.select(*cols)
    with_events = calendar is not None
    if with_events:
        data = _with_events(data, calendar)
    schema = model_schema(series, keys)

    def prepared(pdf: pd.DataFrame) -> tuple[dict, dict]:
        """What the fit of a series needs, and what its model row holds besides."""
        pdf = pdf.sort_values("ds", kind="stable")
        y = pdf["y"].to_numpy(dtype=float)
        valid = np.isfinite(y)
        hx, cal = None, {}
        columns: dict[tuple[str, int], np.ndarray] = {}
        for i, events in enumerate(pdf["_events"] if with_events else []):
            for event in events if events is not None else []:
                key = (event["holiday"], int(event["offset"]))
                cal[key] = event["days"]
                columns.setdefault(key, np.zeros(len(pdf)))[i] = 1.0
        names = sorted(key for key, col in columns.items() if np.any(col[valid] > 0))
        if names:
            hx = np.column_stack([columns[key] for key in names])
        bounds = {c: pdf[c].to_numpy(dtype=float) for c in ("cap", "floor") if growth == "logistic"}
        hist = pdf.loc[valid, "ds"]
        row = {
            **{k: pdf[k].iloc[0] for k in keys}, "growth": growth, "holiday_days": [sorted(cal[h]) for h in names],
            "first_ds": hist.min() if len(hist) else None, "last_ds": hist.max() if len(hist) else None,
        }
        return {"days": _days(pdf["ds"]), "y": y, "growth": growth, **bounds, "holiday_x": hx, "holiday_names": names}, row

    def fit_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: deque[dict] = deque()

        def arguments() -> Iterator[dict]:
            for pdf in each_series(batches, keys):
                needed, row = prepared(pdf)
                waiting.append(row)
                yield needed

        rows = []
        for f in am.fit_many(arguments()):
            rows.append({
                **waiting.popleft(), "status": f.status, "n": int(f.n), "d0": f.d0, "span": f.span,
                "y_scale": f.y_scale, "trend_k": f.k, "trend_m": f.m, "changepoints": f.changepoints, "deltas": f.deltas,
                "sigma": f.sigma,
                "term_component": [t.component for t in f.terms], "term_period": [t.period for t in f.terms],
                "term_harmonic": [t.harmonic for t in f.terms], "term_fn": [t.fn for t in f.terms], "term_beta": f.betas,
                "holiday_name": [h for h, _ in f.holidays], "holiday_offset": [o for _, o in f.holidays],
                "holiday_beta": f.holiday_betas,
            })
            # A series too short for a model has no holiday terms either.
            rows[-1]["holiday_days"] = rows[-1]["holiday_days"][: len(f.holidays)]
            if len(rows) == MODELS_AT_ONCE:
                yield pd.DataFrame(rows, columns=schema.names)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=schema.names)

    n = max(int(series.sparkSession.sparkContext.defaultParallelism), 1)
    return data.repartition(n, *keys).sortWithinPartitions(*keys).mapInPandas(fit_task, schema)


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def _component_terms(component: str) -> Column:
    """The model's terms of one component as ``(period, harmonic, fn, beta)`` structs, in fit order."""
    terms = F.arrays_zip("term_component", "term_period", "term_harmonic", "term_fn", "term_beta")
    return F.filter(terms, lambda x: x["term_component"] == F.lit(component))


def _seasonal(component: str, days: Column) -> Column:
    """Sum of one component's Fourier terms at ``days``; its terms come from :func:`_with_term_lists`."""
    value = F.transform(
        F.col(f"_terms_{component}"),
        lambda x: x["term_beta"] * F.when(
            x["term_fn"] == F.lit("sin"), F.sin(F.lit(2 * math.pi) * x["term_harmonic"] * days / x["term_period"])
        ).otherwise(F.cos(F.lit(2 * math.pi) * x["term_harmonic"] * days / x["term_period"])),
    )
    return F.when(F.size(f"_terms_{component}") > 0, _sum(value) * F.col("y_scale"))


def _holidays(ds: Column) -> Column:
    day = ds.cast("date")
    active = F.filter(F.col("_holiday_terms"), lambda x: F.array_contains(x["holiday_days"], day))
    has = F.size("holiday_name") > 0
    return F.when(has, _sum(F.transform(active, lambda x: x["holiday_beta"])) * F.col("y_scale"))


def _with_term_lists(models: DataFrame) -> DataFrame:
    """Adds per-component term lists and zipped holiday terms, built once per model row.

    Higher-order functions run outside generated code, so whatever depends only on the model
    is computed on the model table (one row per series) rather than on every timestamp.
    """
    return models.select(
        "*", *[_component_terms(c).alias(f"_terms_{c}") for c in COMPONENTS],
        F.arrays_zip("holiday_beta", "holiday_days").alias("_holiday_terms"),
    )


def trend_argument(days: Column) -> Column:
    """Linear trend in scaled units, or the logistic sigmoid's argument."""
    t = (days - F.col("d0")) / F.col("span")
    hinge = _sum(F.zip_with("changepoints", "deltas", lambda s, d: d * F.greatest(t - s, F.lit(0.0))))
    return F.when(F.col("growth") == "linear", F.col("trend_k") * t + F.col("trend_m") + hinge).otherwise(
        F.col("trend_k") * (t - F.col("trend_m")) + hinge
    )


def _predicted(models: DataFrame, frame: DataFrame, keys: list[str]) -> DataFrame:
    ok = _with_term_lists(models.where(F.col("status") == "ok"))
    joined = frame.join(ok.drop("n", "first_ds", "last_ds", "status"), keys, "inner")
    days = epoch_days(F.col("ds"))
    z = trend_argument(days)
    if "cap" in frame.columns:
        logistic = F.col("floor") + (F.col("cap") - F.col("floor")) / (F.lit(1.0) + F.exp(-z))
    else:
        logistic = F.lit(None).cast("double")
    trend = F.when(F.col("growth") == "linear", z * F.col("y_scale")).otherwise(logistic)
    staged = joined.select(
        "*", trend.alias("trend"), *[_seasonal(c, days).alias(c) for c in COMPONENTS], _holidays(F.col("ds")).alias("holidays"),
    )
    extra = F.coalesce(F.col("weekly"), F.lit(0.0)) + F.coalesce(F.col("yearly"), F.lit(0.0)) + F.coalesce(
        F.col("daily"), F.lit(0.0)) + F.coalesce(F.col("holidays"), F.lit(0.0))
    helpers = [f"_terms_{c}" for c in COMPONENTS] + ["_holiday_terms"]
    return staged.drop(*helpers).withColumn("additive_terms", extra).withColumn("yhat", F.col("trend") + F.col("additive_terms"))


def _output_columns(frame: DataFrame) -> list[str]:
    return [*frame.columns, "trend", *COMPONENTS, "holidays", "additive_terms", "yhat"]


def predict(models: DataFrame, frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Point forecast and components of fitted models at the timestamps of ``frame``.

    ``frame`` holds ``keys, ds`` (plus ``cap, floor`` for logistic models) and any other
    columns, which are kept. Returns those plus ``trend, weekly, yearly, daily, holidays,
    additive_terms, yhat``; a component the model lacks is null. Rows of series without a
    usable model are left out.
    """
    return _predicted(models, frame, list(keys)).select(*_output_columns(frame))


def _evaluated(model: pd.Series, days: np.ndarray, cap: np.ndarray | None, floor: np.ndarray | None) -> dict[str, np.ndarray | float]:
    """The columns that :func:`predict` adds, for one model at many timestamps."""
    changes = (np.asarray(model[c], dtype=float) for c in ("changepoints", "deltas"))
    trend = am.trend_scaled((days - model["d0"]) / model["span"], model["growth"], model["trend_k"], model["trend_m"], *changes)
    if model["growth"] == "linear":
        trend = trend * model["y_scale"]
    else:
        with np.errstate(over="ignore"):
            trend = np.full(len(days), np.nan) if cap is None else floor + (cap - floor) / (1.0 + np.exp(-trend))
    terms = [am.Term(*term) for term in zip(*(model[f"term_{part}"] for part in ("component", "period", "harmonic", "fn")))]
    values = am.fourier(days, terms) * np.asarray(model["term_beta"], dtype=float) * model["y_scale"]
    out: dict[str, np.ndarray | float] = {"trend": trend}
    for component in COMPONENTS:
        own = [i for i, term in enumerate(terms) if term.component == component]
        out[component] = values[:, own].sum(axis=1) if own else np.nan
    out["holidays"] = np.nan
    if len(model["holiday_beta"]):
        covered = np.concatenate([np.array(list(d), dtype="datetime64[D]") for d in model["holiday_days"]]).astype(int)
        effects = np.repeat(np.asarray(model["holiday_beta"], dtype=float), [len(d) for d in model["holiday_days"]])
        dates, place = np.unique(np.floor(days), return_inverse=True)
        at = np.minimum(np.searchsorted(dates, covered), len(dates) - 1)
        known = dates[at] == covered
        out["holidays"] = np.bincount(at[known], effects[known], len(dates))[place] * model["y_scale"]
    out["additive_terms"] = sum(np.nan_to_num(out[c]) for c in (*COMPONENTS, "holidays")) + np.zeros(len(days))
    out["yhat"] = trend + out["additive_terms"]
    return out


def forecast(
    models: DataFrame, frame: DataFrame, keys: Sequence[str], ci: float = 0.95, draws: int = 1000, seed: int = 0,
) -> DataFrame:
    """:func:`predict` plus ``yhat_lower`` and ``yhat_upper`` from ``draws`` simulated paths.

    Bounds are the ``(1 - ci) / 2`` and ``(1 + ci) / 2`` quantiles; ``ci = 1`` gives the
    smallest and largest simulated value. Paths are seeded by ``seed`` and the series key.
    """
    keys = list(keys)
    ship_package(models.sparkSession)
    numbers = ["trend", *COMPONENTS, "holidays", "additive_terms", "yhat", "yhat_lower", "yhat_upper"]
    schema, frame_columns = StructType([*frame.schema.fields, *[StructField(c, DoubleType()) for c in numbers]]), frame.columns

    def run(pdf: pd.DataFrame, usable: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty or usable.empty:
            return pd.DataFrame(columns=schema.names)
        pdf = pdf.sort_values("ds", kind="stable").reset_index(drop=True)
        model = usable.iloc[0]
        key_text = "\x1f".join(str(pdf[k].iloc[0]) for k in keys)
        cap, floor = (pdf[c].to_numpy(dtype=float) if "cap" in pdf else None for c in ("cap", "floor"))
        days = _days(pdf["ds"])
        found = _evaluated(model, days, cap, floor)
        found["yhat_lower"], found["yhat_upper"] = am.simulate_bounds(
            (days - model["d0"]) / model["span"], model["growth"], model["trend_k"], model["trend_m"],
            np.asarray(model["changepoints"], dtype=float), np.asarray(model["deltas"], dtype=float), model["sigma"], model["y_scale"],
            found["additive_terms"], cap, floor, ci, draws, zlib.crc32(key_text.encode()) + seed,
        )
        return pd.DataFrame({**{c: pdf[c] for c in frame_columns}, **found}, columns=schema.names)

    n = max(int(models.sparkSession.sparkContext.defaultParallelism), 1)
    # A null key names no series.
    usable = models.where(F.col("status") == "ok").dropna(subset=keys).drop("n", "first_ds", "last_ds", "status", "holiday_name", "holiday_offset")
    wanted = frame.repartition(n, *keys).groupBy(*keys)
    return wanted.cogroup(usable.repartition(n, *keys).groupBy(*keys)).applyInPandas(run, schema)


def forecast_from_month_ends(series: DataFrame, keys: Sequence[str], horizon: int = 12, least_days: int = 36) -> DataFrame:
    """What linear models that know a series only up to a month's end forecast for the days after it.

    A model is fitted at each month end with ``least_days`` values on or before it and at least one in
    the ``horizon`` days after. Returns ``keys, origin, days_ahead, y, yhat, last`` for those days, with
    ``last`` the latest value that the model knew. ``series`` has one finite value a day at most.
    All models of a series share one task, so its history is moved once and not for every month.
    """
    keys = list(keys)
    spark = series.sparkSession
    ship_package(spark)
    numbers = [StructField(c, DoubleType()) for c in ("y", "yhat", "last")]
    schema = StructType([*[series.schema[k] for k in keys], StructField("origin", DateType()), StructField("days_ahead", IntegerType()), *numbers])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        days, y = _days(pdf["ds"]), pdf["y"].to_numpy(dtype=float)
        months = pdf["ds"].to_numpy().astype("datetime64[M]")
        origins, found = [], []
        for month in np.arange(months[0], months[-1] + 1):
            origin = (month + 1).astype("datetime64[D]") - 1
            end = float(origin.astype(int))
            seen, ahead = np.searchsorted(days, [end, end + horizon], "right")
            if seen < least_days or seen == ahead:
                continue
            origins.append((origin, end, seen, ahead))
        models = am.fit_many({"days": days[:seen], "y": y[:seen]} for _, _, seen, _ in origins)
        for (origin, end, seen, ahead), model in zip(origins, models):
            yhat = am.predict_linear(model, days[seen:ahead])
            found.append(pd.DataFrame({"origin": origin.item(), "days_ahead": (days[seen:ahead] - end).astype(int), "y": y[seen:ahead], "yhat": yhat, "last": y[seen - 1]}))
        if not found:
            return pd.DataFrame(columns=schema.names)
        return pd.concat(found).assign(**{k: pdf[k].iloc[0] for k in keys})[schema.names]

    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return series.select(*keys, "ds", F.col("y").cast("double")).repartition(tasks, *keys).groupBy(*keys).applyInPandas(run, schema)


def components(predicted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Long rows ``keys, ds, component, value`` of the trend and each term a model has."""
    cols = ["trend", *COMPONENTS, "holidays"]
    long = predicted.unpivot([*keys, "ds"], cols, "component", "value")
    return long.where(F.col("value").isNotNull())
