"""Validation of raw price bars into one daily close per series, and the quarantine of the rest.

A series is ``venue`` plus ``symbol`` trimmed and upper-cased. Among the valid rows of one
series and day, the latest ``loaded_at`` wins and ties go to the larger close, so repeated rows,
re-exports and row order never change the result, and a later correction replaces the value.
The winner is a ``max`` over a ``(loaded_at, close)`` struct. Rows are shuffled by series and day, so
a venue or symbol holding a large share of rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillcast.functions.timestamps import export_day, is_export_time

SERIES_KEYS = ["venue", "symbol"]


def normalise_symbol(c: Column) -> Column:
    """Symbol with surrounding white space removed and letters upper-cased."""
    return F.upper(F.trim(c, F.lit(" \t\n\r\f\v")))


def reject_reason(time_close: Column, close: Column) -> Column:
    """``bad_time``, ``no_close`` or null for an accepted row."""
    return (
        F.when(~is_export_time(time_close), F.lit("bad_time"))
        .when(close.isNull() | F.isnan(close), F.lit("no_close"))
    )


def tag_bars(bars: DataFrame) -> DataFrame:
    """Adds the normalised symbol as ``series_symbol``, the bar's day ``ds`` and ``reason``."""
    return bars.select(
        "*",
        normalise_symbol(F.col("symbol")).alias("series_symbol"),
        export_day(F.col("time_close")).alias("ds"),
        reject_reason(F.col("time_close"), F.col("close")).alias("reason"),
    )


def latest_per_day(rows: DataFrame, keys: list[str], value: str = "y") -> DataFrame:
    """Keeps one row per ``keys + ds``: latest ``loaded_at``, then the larger value."""
    best = F.max(F.struct(F.col("loaded_at"), F.col(value)))
    # Few rows repeat and the winner is a struct, for which Spark sorts: one sort after the shuffle
    # is cheaper than one on either side of it.
    return rows.repartition(*keys, "ds").groupBy(*keys, "ds").agg(best.alias("_w")).select(
        *keys, "ds", F.col(f"_w.{value}").alias(value), F.col("_w.loaded_at").alias("loaded_at")
    )


def valid_bar_rows(bars: DataFrame) -> DataFrame:
    """Accepted bars as ``venue, symbol (normalised), ds, y, loaded_at``, before de-duplication."""
    tagged = tag_bars(bars)
    return tagged.where(F.col("reason").isNull()).select(
        "venue", F.col("series_symbol").alias("symbol"), "ds", F.col("close").alias("y"), "loaded_at"
    )


def clean_price_series(bars: DataFrame) -> DataFrame:
    """One validated daily close per series and day: ``venue, symbol, ds, y, loaded_at``."""
    return latest_per_day(valid_bar_rows(bars), SERIES_KEYS)


def quarantine_rows(bars: DataFrame) -> DataFrame:
    """The rejected bars themselves, every column kept, with ``reason`` and the normalised symbol."""
    tagged = tag_bars(bars)
    return tagged.where(F.col("reason").isNotNull()).drop("ds")


def quarantine_report(bars: DataFrame) -> DataFrame:
    """Rejected rows and distinct source files per series and reason."""
    q = quarantine_rows(bars)
    return q.groupBy("venue", F.col("series_symbol").alias("symbol"), "reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files")
    )
