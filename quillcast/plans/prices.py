"""Jobs over raw price bars (``price_bars``), their bounds and the whole export files.

A price series is ``venue`` plus the trimmed, upper-cased ``symbol``; see
:mod:`quillcast.operators.cleaning` for the validation rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.functions.timestamps import parse_export_time
from quillcast.operators import bounds, cleaning, distribution, profile, series
from quillcast.session import run_dir
from quillcast.sources import exports, history
from quillcast.streaming.price_stream import start_price_stream
from quillcast.sources.tables import read_table

KEYS = cleaning.SERIES_KEYS


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars")


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the price bars."""
    return profile.missing_counts(price_bars(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count per column of the price bars."""
    return profile.column_info(price_bars(spark, data_dir))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct close-time text and its strict parse (null when it is not exact)."""
    raw = price_bars(spark, data_dir).where(F.col("time_close").isNotNull()).select(F.col("time_close").alias("raw")).distinct()
    return raw.select("raw", parse_export_time(F.col("raw")).alias("ts"))


def write_clean(spark: SparkSession, bars: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Writes the cleaned daily series and the quarantined rows; returns the series read back."""
    out = run_dir(spark, name)
    cleaning.clean_price_series(bars).write.mode("overwrite").parquet(f"{out}/series")
    cleaning.quarantine_rows(bars).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/series"), out


def clean_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validated close per series and day, written with the quarantined rows."""
    cleaned, _ = write_clean(spark, price_bars(spark, data_dir), "clean_price_series")
    return cleaned


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows and files per series and reason; the rows themselves are written too."""
    bars = price_bars(spark, data_dir)
    cleaning.quarantine_rows(bars).write.mode("overwrite").parquet(f"{run_dir(spark, 'quarantine_report')}/quarantine")
    return cleaning.quarantine_report(bars)


def normalised_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    b = read_table(spark, data_dir, "price_bounds")
    return b.select("venue", cleaning.normalise_symbol(F.col("symbol")).alias("symbol"), "ds", "cap", "floor")


def attach_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned daily series with the caller's cap and floor; inverted bounds are reported."""
    cleaned = cleaning.clean_price_series(price_bars(spark, data_dir)).select(*KEYS, "ds", "y")
    folder = run_dir(spark, "attach_bounds")
    bounds.attach_bounds(cleaned, normalised_bounds(spark, data_dir), KEYS).write.parquet(f"{folder}/bounded")
    out = spark.read.parquet(f"{folder}/bounded")
    bounds.inverted_bounds(out, KEYS).write.parquet(f"{folder}/inverted")
    return out.select(*KEYS, "ds", "y", "cap", "floor")


def carry_last_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bound series' cap and floor on its latest day."""
    return bounds.carry_last_bounds(read_table(spark, data_dir, "price_bounds"), KEYS)


def bar_returns(cleaned: DataFrame) -> DataFrame:
    """Daily returns of cleaned series, with no forward fill (clean series have no gaps in value)."""
    return series.pct_change(cleaned.select(*KEYS, "ds", "y"), KEYS, fill_forward=False)


def returns_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bars, take daily returns and summarise them per series.

    Writes the cleaned series, the quarantine and each series' 50-bin returns histogram; the
    returns are written once and read back so the summary and histogram share them.
    """
    cleaned, out = write_clean(spark, price_bars(spark, data_dir), "returns_distribution_job")
    bar_returns(cleaned).write.mode("overwrite").parquet(f"{out}/returns")
    returns = spark.read.parquet(f"{out}/returns")
    distribution.histogram(returns, KEYS, "r", 50).write.mode("overwrite").parquet(f"{out}/histogram")
    summary, _ = distribution.box_summary(returns, KEYS, "r")
    return summary


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def load_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader per stored export file, unknown extensions reported."""
    return exports.load_table(export_files(spark, data_dir))


def scan_csv(spark: SparkSession, data_dir: str, sep: str = ";") -> DataFrame:
    """Typed rows of the ``.csv`` exports."""
    return exports.scan_csv(export_files(spark, data_dir), sep)


def scan_sniffed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the ``.txt`` exports with the detected delimiter."""
    return exports.scan_sniffed_text(export_files(spark, data_dir))


def ingest_price_exports(spark: SparkSession, data_dir: str, sep: str = ";") -> DataFrame:
    """Parsed rows of accepted export files; rejected files and the rows are written."""
    rows, rejected = exports.ingest_price_exports(export_files(spark, data_dir), sep)
    out = run_dir(spark, "ingest_price_exports")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


def upsert_price_history(spark: SparkSession, data_dir: str, batches: int = 1, root: str | None = None) -> DataFrame:
    """Merges the price bars into a persistent daily history at ``root``, by default a fresh folder.

    Only files of the table that are new or changed since earlier runs are read, and of those only source
    files with other content than before are merged. That is done in ``batches`` loads (by a hash of the
    source file's name), so a restart after a stop repeats one load at most.
    """
    bars = price_bars(spark, data_dir)
    root = root or run_dir(spark, "upsert_price_history")
    found = history.new_table_files(spark, root, bars).collect()
    if not found:
        return history.read_history(spark, root)
    # Listed now, so that a file that arrives during the merge is left to the next run.
    bars = bars.where(F.col("_metadata.file_path").isin([f["path"] for f in found]))
    load = F.pmod(F.xxhash64(F.coalesce(F.col("source_file"), F.lit(""))), F.lit(batches))
    for b in range(batches):
        history.merge_new_files(spark, root, bars.where(load == b) if batches > 1 else bars)
    history.remember_table_files(spark.createDataFrame(found), root)
    return history.read_history(spark, root)


def stream_price_bars(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streams the price bar table into a daily history and returns the history once caught up."""
    root = root or run_dir(spark, "stream_price_bars")
    query = start_price_stream(spark, f"{data_dir.rstrip('/')}/price_bars.parquet", f"{root}/history", f"{root}/checkpoint")
    query.awaitTermination()
    return history.read_history(spark, f"{root}/history")
