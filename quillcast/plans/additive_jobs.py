"""Additive trend-seasonality forecast jobs and their report tables.

Quote series (one per ``ticker``) come from the daily close table; price series (one per
``venue, symbol``) come from cleaning the raw price bars. Fitting is one grouped pandas call
per series (:mod:`quillcast.models.additive`); future frames, bounds, metrics and report
tables are built-in Spark operations on top of the model table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.models import additive
from quillcast.operators import bounds, distribution, metrics, series
from quillcast.plans import prices, quotes
from quillcast.session import checkpoint_dir, run_dir
from quillcast.sources.tables import read_table

FORECAST_COLUMNS = ["ds", "is_history", "yhat", "yhat_lower", "yhat_upper", "trend"]
REPORT_TABLES = ["actual_vs_forecast", "components", "bands", "future_only", "returns_distribution", "box_summary"]


def linear_forecast(history: DataFrame, keys: list[str], periods: int, ci: float, calendar: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(models, forecast)``: linear-trend models and their forecast over history plus ``periods`` days."""
    models = additive.fit_additive(history, keys, "linear", calendar)
    frame = series.future_frame(history.where(F.col("y").isNotNull()), keys, periods)
    return models, additive.forecast(models, frame, keys, ci=ci)


def logistic_forecast(history: DataFrame, keys: list[str], periods: int, ci: float) -> tuple[DataFrame, DataFrame]:
    """``(models, forecast)`` of a saturating trend; ``history`` carries per-day ``cap, floor``.

    Future days take each series' bounds of its last history day.
    """
    models = additive.fit_additive(history, keys, "logistic")
    hist = history.where(F.col("y").isNotNull() & F.col("cap").isNotNull() & F.col("floor").isNotNull())
    day_bounds = hist.select(*keys, "ds", "cap", "floor")
    last = bounds.carry_last_bounds(day_bounds, keys).drop("last_ds")
    # A null key names no series.
    past = day_bounds.dropna(subset=[*keys, "ds"]).select(*keys, "ds", F.lit(True).alias("is_history"), "cap", "floor")
    ahead = series.future_frame(hist, keys, periods).where(~F.col("is_history")).join(last, keys, "inner")
    return models, additive.forecast(models, past.unionByName(ahead), keys, ci=ci)


def with_bounds(history: DataFrame, given: DataFrame | None, keys: list[str]) -> DataFrame:
    """Adds ``cap, floor``: the given bounds of the day where present, else automatic ones.

    Automatic bounds sit two sample deviations beyond each series' extremes.
    """
    auto = bounds.auto_bounds(history, keys).select(*keys, F.col("cap").alias("_acap"), F.col("floor").alias("_afloor"))
    out = history.join(auto, keys, "left")
    if given is not None:
        out = out.join(bounds.daily_bounds(given, keys), [*keys, "ds"], "left")
        cap, floor = F.coalesce("cap", "_acap"), F.coalesce("floor", "_afloor")
    else:
        cap, floor = F.col("_acap"), F.col("_afloor")
    return out.select(*history.columns, cap.alias("cap"), floor.alias("floor"))


def _saved_price_series(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, str]:
    cleaned, out = prices.write_clean(spark, prices.price_bars(spark, data_dir), name)
    return cleaned.select(*prices.KEYS, "ds", "y"), out


def additive_linear(spark: SparkSession, data_dir: str, periods: int = 12, ci: float = 0.95) -> DataFrame:
    """Linear-trend forecast of every ticker's daily close over its history and 12 more days."""
    _, fc = linear_forecast(quotes.daily_closes(spark, data_dir), quotes.KEYS, periods, ci)
    return fc.select(*quotes.KEYS, *FORECAST_COLUMNS)


def additive_logistic(spark: SparkSession, data_dir: str, periods: int = 5, ci: float = 0.95) -> DataFrame:
    """Saturating-trend forecast of every price series, with the given bounds or automatic ones."""
    hist, _ = _saved_price_series(spark, data_dir, "additive_logistic")
    bounded = with_bounds(hist, prices.normalised_bounds(spark, data_dir), prices.KEYS)
    _, fc = logistic_forecast(bounded, prices.KEYS, periods, ci)
    return fc.select(*prices.KEYS, *FORECAST_COLUMNS, "cap", "floor")


def additive_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point forecasts of the tickers' fitted models at the days of the daily signal table.

    The signal table stands for a caller's request: any timestamps, in or beyond the history.
    """
    models = additive.fit_additive(quotes.daily_closes(spark, data_dir), quotes.KEYS, "linear")
    wanted = read_table(spark, data_dir, "daily_signals").select("ticker", "ds").distinct()
    return additive.predict(models, wanted, quotes.KEYS).select("ticker", "ds", "yhat")


def additive_intervals(spark: SparkSession, data_dir: str, periods: int = 12, ci: float = 0.95) -> DataFrame:
    """Lower and upper 95% bounds per ticker and day from simulated trend and noise paths."""
    _, fc = linear_forecast(quotes.daily_closes(spark, data_dir), quotes.KEYS, periods, ci)
    return fc.select("ticker", "ds", "yhat", "yhat_lower", "yhat_upper")


def additive_components(spark: SparkSession, data_dir: str, periods: int = 12) -> DataFrame:
    """Trend and each seasonal term of the tickers' forecasts as long rows."""
    hist = quotes.daily_closes(spark, data_dir)
    models = additive.fit_additive(hist, quotes.KEYS, "linear")
    frame = series.future_frame(hist, quotes.KEYS, periods)
    return additive.components(additive.predict(models, frame, quotes.KEYS), quotes.KEYS)


def additive_holidays(spark: SparkSession, data_dir: str, periods: int = 12, ci: float = 0.95) -> DataFrame:
    """Linear forecast of every price series with one term per holiday and window day.

    The calendar of every region is used; a holiday's term is fitted only on series whose
    history it touches.
    """
    hist, _ = _saved_price_series(spark, data_dir, "additive_holidays")
    calendar = additive.holiday_calendar(read_table(spark, data_dir, "holidays"))
    _, fc = linear_forecast(hist, prices.KEYS, periods, ci, calendar)
    return fc.select(*prices.KEYS, *FORECAST_COLUMNS, "holidays")


def price_outlook_job(spark: SparkSession, data_dir: str, periods: int = 12, ci: float = 0.95) -> DataFrame:
    """Forecast of every price series for its next weeks, month ends and month starts, never below zero.

    One row per series, frequency (``W``, ``ME``, ``MS``) and date, with bounds at ``ci`` coverage. The
    forecast of a series with fewer than two days is null.
    """
    keys = prices.KEYS
    hist, out = _saved_price_series(spark, data_dir, "price_outlook_job")
    ahead = [
        series.future_frame(hist, keys, periods, f).where(~F.col("is_history")).select(*keys, F.lit(f).alias("frequency"), "ds")
        for f in ("W", "ME", "MS")
    ]
    dates = ahead[0].unionByName(ahead[1]).unionByName(ahead[2])
    # A date under two frequencies is forecast once, so both rows agree.
    models = additive.fit_additive(hist, keys, "linear")
    fc = additive.forecast(models, dates.select(*keys, "ds").distinct(), keys, ci=ci)
    values = [F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c)).alias(c) for c in ("yhat", "yhat_lower", "yhat_upper")]
    dates.join(fc.select(*keys, "ds", *values), [*keys, "ds"], "left").select(
        *keys, "frequency", "ds", "yhat", "yhat_lower", "yhat_upper"
    ).write.parquet(f"{out}/outlook")
    return spark.read.parquet(f"{out}/outlook")


def additive_forecast_check(spark: SparkSession, data_dir: str, train_frac: float = 0.9) -> DataFrame:
    """How well the linear forecast of each price series fits its days, and days it has not seen.

    The model is fitted to the first ``train_frac`` of a series' days and predicts all of them. One
    row per series with the days, mean squared error and R² of either part. R² is null for fewer
    than two days; all four are null for series with fewer than two days to fit.
    """
    keys = prices.KEYS
    hist, _ = _saved_price_series(spark, data_dir, "additive_forecast_check")
    split = series.ordered_split(hist, keys, [("train", train_frac)])
    models = additive.fit_additive(split.where(F.col("part") == "train").drop("part"), keys, "linear")
    predicted = additive.predict(models, split, keys).select(*keys, "ds", "yhat")
    rows = split.join(predicted, [*keys, "ds"], "left")

    def scores(part: str) -> list:
        y = F.when(F.col("part") == part, F.col("y"))
        mse = F.avg((y - F.col("yhat")) * (y - F.col("yhat")))
        r2 = F.when(F.min(y) == F.max(y), F.when(mse == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(F.lit(1.0) - mse / F.var_pop(y))
        n = F.count(y)
        return [n.alias(f"n_{part}"), mse.alias(f"{part}_mse"), F.when((n >= 2) & mse.isNotNull(), r2).alias(f"{part}_r2")]

    found = rows.groupBy(*keys).agg(*scores("train"), *scores("test"))
    known = F.col("n_train") >= 2
    measured = [F.when(known, F.col(c)).alias(c) for c in ("train_mse", "train_r2", "test_mse", "test_r2")]
    return found.select(*keys, "n_train", "n_test", *measured)


def forecast_coverage_check(spark: SparkSession, data_dir: str, train_frac: float = 0.9, ci: float = 0.95) -> DataFrame:
    """Whether the linear forecast's bounds hold as many unseen days of each price series as they claim.

    The model is fitted to the first ``train_frac`` of a series' days and gives the others bounds. One
    row per series with the days of both parts, the days ``below`` and ``above`` the bounds, and
    ``coverage``, the share within them. A close on a bound is within. All three are null for series
    with fewer than two days to fit.
    """
    keys = prices.KEYS
    hist, _ = _saved_price_series(spark, data_dir, "forecast_coverage_check")
    split = series.ordered_split(hist, keys, [("train", train_frac)])
    models = additive.fit_additive(split.where(F.col("part") == "train").drop("part"), keys, "linear")
    unseen = split.where(F.col("part") != "train").select(*keys, "ds")
    bounded = additive.forecast(models, unseen, keys, ci=ci).select(*keys, "ds", "yhat_lower", "yhat_upper")
    days = split.join(bounded, [*keys, "ds"], "left")
    counts = days.groupBy(*keys).agg(
        F.count_if(F.col("part") == "train").alias("n_train"), F.count_if(F.col("part") != "train").alias("n_test"),
        F.count_if(F.col("y") < F.col("yhat_lower")).alias("below"), F.count_if(F.col("y") > F.col("yhat_upper")).alias("above"),
    )
    coverage = (1 - (F.col("below") + F.col("above")) / F.col("n_test")).alias("coverage")
    known = F.col("n_train") >= 2
    found = counts.select(*keys, "n_train", "n_test", "below", "above", coverage)
    return found.withColumns({c: F.when(known, F.col(c)) for c in ("below", "above", "coverage")})


def forecast_horizon_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the linear forecast's error grows with the days ahead, from 1 to 12.

    Each price series is forecast from every past month end by a model that knows only the days up to
    it. One row per series and days ahead, with the number of forecasts and their errors; ``last_mae``
    is the error of simply repeating the last close, which a useful forecast beats.
    """
    keys = prices.KEYS
    hist, _ = _saved_price_series(spark, data_dir, "forecast_horizon_job")
    error = F.col("yhat") - F.col("y")
    return additive.forecast_from_month_ends(hist, keys, horizon=12).groupBy(*keys, "days_ahead").agg(
        F.count("*").alias("n"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(F.col("last") - F.col("y"))).alias("last_mae"),
    )


def additive_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bars; 12-day linear forecast with in-sample MSE and R²; 5-day logistic forecast.

    Both forecasts use 95% intervals; the logistic one uses automatic bounds. Rows are tagged
    by ``model``; ``mse`` and ``r2`` compare the linear fit with the history it was fitted on.
    """
    keys = prices.KEYS
    hist, out = _saved_price_series(spark, data_dir, "additive_forecast_job")
    _, lin = linear_forecast(hist, keys, 12, 0.95)
    lin.write.parquet(f"{out}/linear")
    lin = spark.read.parquet(f"{out}/linear")
    scores = metrics.forecast_errors(series.align_predictions(hist, lin, keys), keys).select(*keys, "mse", "r2")
    scores.write.parquet(f"{out}/metrics")
    _, logi = logistic_forecast(with_bounds(hist, None, keys), keys, 5, 0.95)
    cols = [*keys, F.col("model"), *FORECAST_COLUMNS]
    lin_rows = lin.withColumn("model", F.lit("linear")).join(spark.read.parquet(f"{out}/metrics"), keys, "left")
    log_rows = logi.withColumn("model", F.lit("logistic")).select(*cols, F.lit(None).cast("double").alias("mse"), F.lit(None).cast("double").alias("r2"))
    return lin_rows.select(*cols, "mse", "r2").unionByName(log_rows)


def report_tables(history: DataFrame, forecast: DataFrame, keys: list[str]) -> dict[str, DataFrame]:
    """The six report tables of a fitted forecast, by name.

    ``actual_vs_forecast``: actual and forecast on one timeline; ``components``: trend and
    seasonal terms as long rows; ``bands``: point forecast and bounds as long rows;
    ``future_only``: rows from the last observed day on; ``returns_distribution``: the 50-bin
    histogram of daily returns with the density curve scaled to it; ``box_summary``: box-plot
    numbers of the returns.
    """
    spark = history.sparkSession
    path = f"{run_dir(spark, 'report_returns')}/returns"
    series.pct_change(history.select(*keys, "ds", "y"), keys).write.parquet(path)
    returns = spark.read.parquet(path)  # three tables below read them
    hist = distribution.histogram(returns, keys, "r", 50).select(
        *keys, F.lit("histogram").alias("kind"), F.col("bin").cast("int").alias("index"),
        ((F.col("lo_edge") + F.col("hi_edge")) / 2).alias("x"), F.col("count").cast("double").alias("value"),
    )
    dens = distribution.kde(returns, keys, "r", 200).select(
        *keys, F.lit("density").alias("kind"), F.col("point").alias("index"), "x", F.col("scaled").alias("value"),
    )
    summary, _ = distribution.box_summary(returns, keys, "r")
    return {
        "actual_vs_forecast": series.actual_and_forecast(history, forecast, keys),
        "components": additive.components(forecast, keys),
        "bands": series.melt_forecast(forecast.select(*keys, "ds", "yhat", "yhat_lower", "yhat_upper"), keys),
        "future_only": series.forecast_only(forecast.select(*keys, "ds", "yhat", "yhat_lower", "yhat_upper"), history, keys),
        "returns_distribution": hist.unionByName(dens),
        "box_summary": summary,
    }


def write_report_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Writes each table under ``folder/<name>`` and returns ``table, path, rows``."""
    rows = []
    for name in REPORT_TABLES:
        path = f"{folder}/{name}"
        tables[name].write.parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table string, path string, rows bigint")


def new_report_run(root: str) -> str:
    """A new run folder under ``root``; run names sort by time, so the newest is the report."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{root.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"


def latest_report(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Reads ``table`` of the newest complete run under ``root``."""
    index = spark.read.parquet(f"{root.rstrip('/')}/index")
    newest = index.agg(F.max("run").alias("run")).first()["run"]
    return spark.read.parquet(f"{root.rstrip('/')}/{newest}/{table}")


def publish_report(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Writes a report run and then appends it to ``root/index``.

    A run becomes the current report only once all six tables are written, so a stop part-way
    leaves the previous report current; earlier runs stay readable and are never deleted.
    """
    folder = new_report_run(root)
    written = write_report_tables(spark, tables, folder)
    run = folder.rsplit("/", 1)[1]
    written.select(F.lit(run).alias("run"), "*").write.mode("append").parquet(f"{root.rstrip('/')}/index")
    return written


def forecast_report_job(spark: SparkSession, data_dir: str, periods: int = 5, ci: float = 0.95) -> DataFrame:
    """Clean the bars, fit saturating-trend forecasts with automatic bounds, write the six report tables."""
    keys = prices.KEYS
    hist, out = _saved_price_series(spark, data_dir, "forecast_report_job")
    _, fc = logistic_forecast(with_bounds(hist, None, keys), keys, periods, ci)
    fc.write.parquet(f"{out}/forecast")
    tables = report_tables(hist, spark.read.parquet(f"{out}/forecast"), keys)
    return write_report_tables(spark, tables, f"{out}/report")


def write_report(spark: SparkSession, data_dir: str, root: str | None = None, periods: int = 12, ci: float = 0.95) -> DataFrame:
    """Linear forecasts of the tickers, written as a new current run of the report at ``root``.

    ``root`` defaults to ``reports/write_report`` under the shared checkpoint folder.
    """
    keys = quotes.KEYS
    root = root or f"{checkpoint_dir(spark).rstrip('/')}/quillcast/reports/write_report"
    staging = run_dir(spark, "write_report")
    quotes.daily_closes(spark, data_dir).write.parquet(f"{staging}/history")
    hist = spark.read.parquet(f"{staging}/history")
    _, fc = linear_forecast(hist, keys, periods, ci)
    fc.write.parquet(f"{staging}/forecast")
    tables = report_tables(hist, spark.read.parquet(f"{staging}/forecast"), keys)
    return publish_report(spark, tables, root)
