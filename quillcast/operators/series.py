"""Series-shaped relational operators over long tables of ``keys..., ds, y``.

Every operator takes the key columns of a series, so one call handles any number of series; an
empty key list is the single-series case. Ordered operators order by ``ds`` inside each series.
Per-series windows are safe at scale because a series holds one row per day after
``daily_values``: the daily roll-up runs first, with map-side partial aggregation, so a hot
series is reduced before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillcast.functions.timestamps import add_days
from quillcast.functions.values import valid_number


def series_window(keys: Sequence[str], order: str | Column = "ds") -> Window:
    """Window over each series, ordered by ``order`` (``ds`` by default)."""
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    return w.orderBy(order)


def _key_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def to_series(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Long series form: the key columns, ``ds`` and ``y``; every row kept."""
    return df.select(*keys, F.col(time).alias("ds"), F.col(value).alias("y"))


def daily_values(
    df: DataFrame,
    keys: Sequence[str],
    time: str = "ds",
    value: str = "close",
    keep_empty: bool = False,
    positive: bool = False,
) -> DataFrame:
    """One value per series and timestamp: the largest that is neither null nor NaN.

    ``keep_empty`` keeps timestamps with no valid value, with ``y`` null. ``positive`` also
    ignores values at or below zero, as needed before taking logarithms.
    """
    v = valid_number(F.col(value))
    if positive:
        v = F.when(v > 0, v)
    out = df.groupBy(*keys, F.col(time).alias("ds")).agg(F.max(v).alias("y"))
    if not keep_empty:
        out = out.where(F.col("y").isNotNull())
    return out


def sort_and_index(df: DataFrame, keys: Sequence[str], value: str = "y") -> DataFrame:
    """Numbers each series' rows 0, 1, ... by ``ds`` then value, missing ones last.

    Rows are numbered within their series and timestamp, and each timestamp's offset comes
    from a running sum over the per-timestamp counts (one row per series and timestamp), so
    no task holds a whole series even when one series has most of the rows.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, "ds").agg(F.count(F.lit(1)).alias("_c"))
    before = series_window(keys, F.asc_nulls_last("ds")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("ds").alias("_ds"),
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_before"),
    )
    rows = df.select(*[F.col(k).alias(f"_r{i}") for i, k in enumerate(keys)], F.col("ds").alias("_rds"), F.col(value).alias("y"))
    cond = [F.col(f"_r{i}").eqNullSafe(F.col(f"_k{i}")) for i in range(len(keys))] + [F.col("_rds").eqNullSafe(F.col("_ds"))]
    joined = rows.join(offsets, cond, "inner").select(
        *[F.col(f"_r{i}").alias(k) for i, k in enumerate(keys)], F.col("_rds").alias("ds"), "y", "_before"
    )
    within = Window.partitionBy(*keys, "ds").orderBy(F.asc_nulls_last("y"))
    idx = (F.col("_before") + F.row_number().over(within) - 1).cast("bigint")
    return joined.select(*keys, idx.alias("idx"), "ds", "y")


def pct_change(series: DataFrame, keys: Sequence[str], fill_forward: bool = True) -> DataFrame:
    """Percentage change from the previous row of each series, ``100 * (y / prev - 1)``.

    Missing values are first replaced by the last earlier value when ``fill_forward``. Rows
    with no previous value, a previous value of 0, or a still-missing value are dropped.
    """
    w = series_window(keys)
    y = F.col("y")
    filled = F.last(y, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)) if fill_forward else y
    staged = series.select(*keys, "ds", filled.alias("_y"))
    prev = F.lag("_y", 1).over(w)
    staged = staged.select(*keys, "ds", "_y", prev.alias("_prev"))
    r = F.lit(100.0) * (F.col("_y") / F.col("_prev") - F.lit(1.0))
    return staged.where(
        F.col("_y").isNotNull() & F.col("_prev").isNotNull() & (F.col("_prev") != 0)
    ).select(*keys, "ds", r.alias("r"))


def ordered_split(series: DataFrame, keys: Sequence[str], cuts: Sequence[tuple[str, float]]) -> DataFrame:
    """Time-ordered split of each series into consecutive parts.

    ``cuts`` lists ``(part, upper_fraction)`` in order; the rows numbered up to
    ``floor(upper_fraction * n)`` that are not in an earlier part get that part's name, and
    the remaining rows get the name ``"test"``.
    """
    n = F.count(F.lit(1)).over(_key_window(keys))
    rn = F.row_number().over(series_window(keys))
    staged = series.withColumn("_n", n).withColumn("_rn", rn)
    part = None
    for name, frac in cuts:
        cond = F.col("_rn") <= F.floor(F.col("_n") * F.lit(float(frac)))
        part = F.when(cond, F.lit(name)) if part is None else part.when(cond, F.lit(name))
    part = part.otherwise(F.lit("test")) if part is not None else F.lit("test")
    return staged.withColumn("part", part).drop("_n", "_rn")


def number_test_steps(series: DataFrame, keys: Sequence[str], train_frac: float = 0.9) -> DataFrame:
    """Adds ``step`` (0, 1, ... for the held-out tail, null for training rows) and ``n``."""
    n = F.count(F.lit(1)).over(_key_window(keys))
    rn = F.row_number().over(series_window(keys))
    staged = series.withColumn("_n", n).withColumn("_rn", rn)
    cut = F.floor(F.col("_n") * F.lit(float(train_frac)))
    step = F.when(F.col("_rn") > cut, F.col("_rn") - cut - 1).cast("int")
    return staged.withColumn("step", step).withColumnRenamed("_n", "n").drop("_rn")


def expanding_folds(series: DataFrame, keys: Sequence[str], train_frac: float = 0.9) -> DataFrame:
    """One fold per held-out row; its history is every earlier row of the series."""
    w = series_window(keys)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    staged = number_test_steps(series, keys, train_frac).select(
        *keys,
        "ds",
        "y",
        "step",
        F.count(F.lit(1)).over(before).cast("bigint").alias("history_n"),
        F.min("ds").over(before).alias("history_first_ds"),
        F.lag("ds", 1).over(w).alias("history_last_ds"),
    )
    return staged.where(F.col("step").isNotNull()).drop("step")


def backtest_checkpoints(steps: DataFrame, keys: Sequence[str], every: int = 20) -> DataFrame:
    """Backtest rows at every ``every``-th step (counting from 1) and each series' last step."""
    last = F.max("step").over(_key_window(keys))
    return (
        steps.withColumn("_last", last)
        .where(((F.col("step") + 1) % every == 0) | (F.col("step") == F.col("_last")))
        .drop("_last")
    )


def step_after(last: Column, step: Column, frequency: str) -> Column:
    """The ``step``-th date of a frequency strictly after ``last``, at midnight for all but days.

    ``D``: days, at the time of ``last``; ``W``: Sundays; ``MS``: first days of months; ``ME``: last
    days of months.
    """
    if frequency == "D":
        return add_days(last, step)
    day = last.cast("date")
    if frequency == "W":
        date = F.date_add(F.next_day(day, "Sun"), 7 * (step - 1))
    elif frequency == "MS":
        date = F.add_months(F.trunc(day, "month"), step)
    elif frequency == "ME":
        over = F.when(day == F.last_day(day), F.lit(0)).otherwise(F.lit(1))
        date = F.last_day(F.add_months(F.trunc(day, "month"), step - over))
    else:
        raise ValueError(f"frequency {frequency!r} is not one of D, W, MS and ME")
    return date.cast("timestamp_ntz")


def future_frame(history: DataFrame, keys: Sequence[str], periods: int, frequency: str = "D") -> DataFrame:
    """Every distinct history timestamp of each series plus ``periods`` steps after the last.

    See :func:`step_after` for the frequencies.
    """
    past = history.select(*keys, "ds").distinct().withColumn("is_history", F.lit(True))
    if periods <= 0:
        return past
    last = history.groupBy(*keys).agg(F.max("ds").alias("_last"))
    steps = last.select(*keys, "_last", F.explode(F.sequence(F.lit(1), F.lit(int(periods)))).alias("_i"))
    ahead = steps.select(*keys, step_after(F.col("_last"), F.col("_i"), frequency).alias("ds"))
    return past.unionByName(ahead.withColumn("is_history", F.lit(False)))


def date_forecast_steps(forecasts: DataFrame, keys: Sequence[str], values: str = "values", last_ds: str = "last_ds") -> DataFrame:
    """Explodes an array of forecast values onto the calendar days after ``last_ds``."""
    exploded = forecasts.select(*keys, last_ds, F.posexplode(values).alias("_pos", "value"))
    return exploded.select(
        *keys,
        (F.col("_pos") + 1).cast("int").alias("step"),
        add_days(F.col(last_ds), F.col("_pos") + 1).alias("ds"),
        "value",
    )


def forecast_only(forecast: DataFrame, history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forecast rows at or after each series' last observed timestamp."""
    if not keys:
        return forecast_only(forecast.withColumn("_one", F.lit(1)), history.withColumn("_one", F.lit(1)), ["_one"]).drop("_one")
    last = history.groupBy(*keys).agg(F.max("ds").alias("_last"))
    joined = forecast.join(last, list(keys), "inner")
    return joined.where(F.col("ds") >= F.col("_last")).drop("_last")


def melt_forecast(forecast: DataFrame, keys: Sequence[str], columns: Sequence[str] = ("yhat", "yhat_lower", "yhat_upper")) -> DataFrame:
    """Point forecast and interval columns as long ``(keys, ds, metric, value)`` rows, nulls kept."""
    return forecast.unpivot([*keys, "ds"], list(columns), "metric", "value")


def actual_and_forecast(actual: DataFrame, forecast: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Actual and forecast values on one timeline, tagged ``kind``."""
    a = actual.select(*keys, "ds", F.lit("actual").alias("kind"), F.col("y").cast("double").alias("value"))
    f = forecast.select(*keys, "ds", F.lit("forecast").alias("kind"), F.col("yhat").cast("double").alias("value"))
    return a.unionByName(f)


def align_predictions(actual: DataFrame, forecast: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pairs each actual ``y`` with the ``yhat`` of the same series and timestamp."""
    return actual.select(*keys, "ds", "y").join(forecast.select(*keys, "ds", "yhat"), [*keys, "ds"], "inner")


def in_sample_rows(table: DataFrame, history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``table`` whose series and timestamp occur in ``history``; never multiplied."""
    return table.join(history.select(*keys, "ds"), [*keys, "ds"], "left_semi")


def series_extent(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count and first and last timestamp of each series."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")
    )


def seasonal_decompose(series: DataFrame, keys: Sequence[str], period: int) -> DataFrame:
    """Additive decomposition: centred moving-average trend, mean seasonal term and residual.

    The trend averages the ``period`` rows around each row; for an even period it spans
    ``period + 1`` rows with half weight at both ends. It is null where that window runs off
    the series. The seasonal term of phase ``row mod period`` is the mean detrended value of
    that phase minus the mean of those phase means.
    """
    p = int(period)
    w = series_window(keys)
    half = p // 2
    if p % 2:
        trend = F.avg("y").over(w.rowsBetween(-half, half))
        span = p
    else:
        inner = F.sum("y").over(w.rowsBetween(-half + 1, half - 1))
        ends = F.lag("y", half).over(w) + F.lead("y", half).over(w)
        trend = (inner + ends / 2) / F.lit(float(p))
        span = p + 1
    rn = F.row_number().over(w) - 1
    n = F.count(F.lit(1)).over(_key_window(keys))
    staged = series.select(*keys, "ds", "y", trend.alias("_trend"), rn.alias("_rn"), n.alias("_n"))
    staged = staged.withColumn(
        "trend",
        F.when((F.col("_rn") >= (span // 2)) & (F.col("_rn") < F.col("_n") - (span // 2)), F.col("_trend")),
    ).withColumn("_phase", F.col("_rn") % p)
    phase_means = staged.groupBy(*keys, "_phase").agg(F.avg(F.col("y") - F.col("trend")).alias("_pm"))
    centred = phase_means.withColumn("_seasonal", F.col("_pm") - F.avg("_pm").over(_key_window(keys)))
    out = staged.join(centred.select(*keys, "_phase", "_seasonal"), [*keys, "_phase"], "left")
    return out.select(
        *keys,
        "ds",
        "y",
        "trend",
        F.col("_seasonal").alias("seasonal"),
        (F.col("y") - F.col("trend") - F.col("_seasonal")).alias("resid"),
    )


def dickey_fuller(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Dickey-Fuller statistic with a constant and no lagged differences, per series.

    Regresses ``d = y_t - y_(t-1)`` on ``x = y_(t-1)`` with the ``regr_*`` aggregates, so the
    whole test is two passes of built-in expressions. Series with fewer than three pairs or a
    zero denominator are left out.
    """
    w = series_window(keys)
    x = F.lag("y", 1).over(w)
    pairs = series.select(*keys, x.alias("x"), (F.col("y") - x).alias("d")).where(F.col("x").isNotNull())
    m = F.count(F.lit(1))
    sxx = F.regr_sxx("d", "x")
    sxy = F.regr_sxy("d", "x")
    syy = F.regr_syy("d", "x")
    stats = pairs.groupBy(*keys).agg(m.alias("m"), sxx.alias("sxx"), sxy.alias("sxy"), syy.alias("syy"))
    b = F.col("sxy") / F.col("sxx")
    ssr = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    se = F.sqrt(ssr / (F.col("m") - 2) / F.col("sxx"))
    out = stats.where((F.col("m") >= 3) & (F.col("sxx") != 0)).select(*keys, "m", b.alias("b"), se.alias("_se"))
    return out.where(F.col("_se") != 0).select(*keys, F.col("m").cast("bigint"), "b", (F.col("b") / F.col("_se")).alias("stat"))
