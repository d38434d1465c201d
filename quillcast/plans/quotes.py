"""Jobs over the stored daily quote table (``quotes``) and its regressors (``daily_signals``).

A quote series is one ticker. Most jobs start from ``daily_values``: per ticker and day the
largest close that is neither null nor NaN, reduced with map-side partial aggregation before
any per-series window runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.functions.values import log_value
from quillcast.operators import bounds, distribution, series
from quillcast.session import run_dir
from quillcast.sources.tables import read_table

KEYS = ["ticker"]


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes")


def daily_closes(spark: SparkSession, data_dir: str, keep_empty: bool = False) -> DataFrame:
    """``ticker, ds, y``: the largest valid close per ticker and day."""
    q = quotes(spark, data_dir).select("ticker", "ds", "close")
    return series.daily_values(q, KEYS, "ds", "close", keep_empty=keep_empty)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ticker, ds, r``: percentage change of the forward-filled daily close."""
    return series.pct_change(daily_closes(spark, data_dir, keep_empty=True), KEYS)


def stored_returns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Daily returns written once under the job's run folder and read back.

    The distribution summaries pass over the returns twice (statistics, then bins or
    fences); reading the small stored table keeps the raw quotes to a single scan.
    """
    path = f"{run_dir(spark, name)}/returns"
    daily_returns(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a close, and first and last day, per ticker."""
    q = quotes(spark, data_dir).where(F.col("close").isNotNull()).select("ticker", "ds")
    return series.series_extent(q, KEYS)


def auto_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic logistic bounds per ticker: two sample deviations beyond the extremes."""
    return bounds.auto_bounds(daily_closes(spark, data_dir), KEYS)


def histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """50-bin histogram of daily returns per ticker, empty bins kept."""
    return distribution.histogram(stored_returns(spark, data_dir, "histogram"), KEYS, "r", bins)


def kde(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian density of daily returns per ticker on 200 points."""
    return distribution.kde(stored_returns(spark, data_dir, "kde"), KEYS, "r", points)


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of daily returns per ticker; the outlier rows are written alongside."""
    summary, outliers = distribution.box_summary(stored_returns(spark, data_dir, "box_summary"), KEYS, "r")
    outliers.write.mode("overwrite").parquet(f"{run_dir(spark, 'box_summary')}/outliers")
    return summary


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dickey-Fuller statistic of log closes per ticker (constant, no lagged differences)."""
    q = quotes(spark, data_dir).select("ticker", "ds", "close")
    logs = series.daily_values(q, KEYS, positive=True).withColumn("y", F.ln("y"))
    return series.dickey_fuller(logs, KEYS)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote rows with no null or NaN in any column, repeats kept."""
    return quotes(spark, data_dir).dropna()


def future_frame(spark: SparkSession, data_dir: str, periods: int = 12) -> DataFrame:
    """History days with a close plus a 12-day daily horizon per ticker."""
    hist = quotes(spark, data_dir).where(F.col("close").isNotNull()).select("ticker", "ds")
    return series.future_frame(hist, KEYS, periods)


def in_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regressor rows whose ticker and day have a close in the quote table."""
    hist = quotes(spark, data_dir).where(F.col("close").isNotNull())
    return series.in_sample_rows(read_table(spark, data_dir, "daily_signals"), hist, KEYS)


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log of the daily close; non-positive closes are dropped and counted per ticker."""
    daily = daily_closes(spark, data_dir)
    dropped = daily.where(F.col("y") <= 0).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("dropped"))
    dropped.write.mode("overwrite").parquet(f"{run_dir(spark, 'log_transform')}/dropped")
    return daily.where(F.col("y") > 0).select("ticker", "ds", log_value(F.col("y")).alias("log_y"))


def ordered_split(spark: SparkSession, data_dir: str, frac: float = 0.9) -> DataFrame:
    """First 90% of each ticker's days train, the rest test."""
    return series.ordered_split(daily_closes(spark, data_dir), KEYS, [("train", frac)])


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, dev and test at 80, 10 and 10 percent of each ticker's days, in time order."""
    return series.ordered_split(daily_closes(spark, data_dir), KEYS, [("train", 0.8), ("dev", 0.9)])


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One backtest fold per held-out day, with the extent of its history."""
    return series.expanding_folds(daily_closes(spark, data_dir), KEYS, 0.9)


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily percentage change of the forward-filled close per ticker."""
    return daily_returns(spark, data_dir)


def scan_quotes(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None, start: dt.date = dt.date(2024, 1, 1)
) -> DataFrame:
    """Closes of the chosen tickers (all when ``None``) from ``start``; one per ticker and day."""
    q = quotes(spark, data_dir)
    cond = (F.col("ds") >= F.lit(start.isoformat()).cast("timestamp_ntz")) & F.col("close").isNotNull()
    if tickers is not None:
        cond = cond & F.col("ticker").isin(list(tickers))
    return q.where(cond).groupBy("ticker", "ds").agg(F.max("close").alias("close"))


def seasonal_decompose(spark: SparkSession, data_dir: str, period: int = 7) -> DataFrame:
    """Weekly additive decomposition of each ticker's daily close."""
    return series.seasonal_decompose(daily_closes(spark, data_dir), KEYS, period)


def sort_and_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote row numbered from 0 per ticker by day, then close."""
    q = quotes(spark, data_dir).select("ticker", "ds", "close")
    return series.sort_and_index(q, KEYS, value="close")


def to_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote rows as ``ticker, ds, y``."""
    return series.to_series(quotes(spark, data_dir), KEYS, "ds", "close")
