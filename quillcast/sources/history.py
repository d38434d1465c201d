"""A persistent daily price history kept current by merging batches, newest load first.

The history lives under one root folder:

* ``snapshots/<version>-<id>/month=<yyyy-MM>/``: the months a merge rewrote, one row per
  ``venue, symbol, ds`` with ``y`` and ``loaded_at``;
* ``incoming/<batch>-<id>/``: a batch's valid rows, staged once;
* ``quarantine/<batch>-<id>/``: the rejected rows of a batch;
* ``files/batch=<batch>/``: the source files a load read, with their row counts and content sums;
* ``table_files/``: the files of the bar table that were merged in full;
* ``_log/``: one appended row per committed merge (``version, batch_id, snapshot,
  quarantine, months``).

A merge writes its snapshot and quarantine first and appends its log row last, so a stop
part-way leaves an unreferenced folder that is never read, and the batch is applied again on
restart. A batch already in the log is skipped, so reruns change nothing. Because the winner
of a key is the largest ``(loaded_at, y)``, an associative choice, the result does not depend
on how rows are cut into batches or in which order batches arrive.

A merge rewrites only the months its batch touches, reading their current rows from storage
(which also cuts the lineage between batches); loads of recent bars therefore cost in
proportion to the recent months, not the whole history. The shuffle is one ``groupBy`` on
the key with map-side partial aggregation.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.operators import cleaning

KEYS = ["venue", "symbol", "ds"]
LOG_SCHEMA = "version bigint, batch_id string, snapshot string, quarantine string, months array<string>"
TABLE_FILES = ["path", "size", "changed"]
EMPTY_SCHEMA = "venue string, symbol string, ds timestamp_ntz, y double, loaded_at timestamp_ntz"


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    path = f"{root.rstrip('/')}/_log"
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(path)
    except Exception as exc:  # the log does not exist before the first commit
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def latest_commit(spark: SparkSession, root: str):
    """The log row of the newest committed version, or ``None`` for an empty history."""
    log = _log(spark, root)
    if log is None:
        return None
    return log.orderBy(F.desc("version")).limit(1).first()


def is_applied(spark: SparkSession, root: str, batch_id: str) -> bool:
    log = _log(spark, root)
    return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0


def month_paths(spark: SparkSession, root: str, months: list[str] | None = None) -> list[str]:
    """Folders holding the current rows of each month (of ``months``, or of every month).

    A month's rows live in the newest committed version that rewrote it. The list has one
    entry per month of history, so its size follows the calendar, not the rows.
    """
    log = _log(spark, root)
    if log is None:
        return []
    written = log.select("version", "snapshot", F.explode("months").alias("month"))
    if months is not None:
        written = written.where(F.col("month").isin(list(months)))
    newest = written.groupBy("month").agg(F.max(F.struct("version", "snapshot")).alias("_v"))
    return [f"{r['snapshot']}/month={r['month']}" for r in newest.select("month", "_v.snapshot").collect()]


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], EMPTY_SCHEMA)
    return spark.read.schema(EMPTY_SCHEMA).parquet(*paths)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The current history: ``venue, symbol, ds, y, loaded_at`` (empty before any merge)."""
    return _read(spark, month_paths(spark, root))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame | None:
    """Rejected rows of every committed batch, or ``None`` when nothing was committed."""
    log = _log(spark, root)
    if log is None:
        return None
    paths = [r["quarantine"] for r in log.select("quarantine").distinct().collect()]
    return spark.read.parquet(*paths)


def new_table_files(spark: SparkSession, root: str, bars: DataFrame) -> DataFrame:
    """Files of the stored table ``bars`` that are new or changed since :func:`remember_table_files`.

    Returns ``path, size, changed``. Files are told apart by these alone, so no column of the table is read.
    """
    now = bars.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct().toDF(*TABLE_FILES)
    try:
        known = spark.read.schema(now.schema).parquet(f"{root.rstrip('/')}/table_files")
    except AnalysisException as exc:  # the first run
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return now
    return now.join(known, TABLE_FILES, "left_anti")


def remember_table_files(files: DataFrame, root: str) -> None:
    """Notes that all bars of ``files`` are merged."""
    files.write.mode("append").parquet(f"{root.rstrip('/')}/table_files")


def unread_files(spark: SparkSession, root: str, bars: DataFrame) -> DataFrame:
    """Source files whose rows no committed load has read: ``source_file, rows, content``.

    A file counts as read only with the same number of rows and the same content, so one that has
    grown or changed since is read again. That is harmless, as the newest row of a day wins.
    """
    row = F.xxhash64("venue", "symbol", "time_close", "close", "loaded_at")
    now = bars.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.pmod(row, F.lit(1 << 31))).alias("content"))
    log = _log(spark, root)
    if log is None:
        return now
    schema = "source_file string, rows bigint, content bigint, batch string"
    try:
        known = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/files")
    except AnalysisException as exc:  # only other batches were merged so far
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return now
    applied = known.join(log.select(F.col("batch_id").alias("batch")), "batch", "left_semi")
    return now.join(applied, ["source_file", "rows", "content"], "left_anti")


def merge_new_files(spark: SparkSession, root: str, bars: DataFrame) -> bool:
    """Merges the bars of all source files that are new or changed since the last load.

    Returns ``False`` when there are none. A load that stops part-way is not committed, and the
    next one reads its files again.
    """
    batch = f"load-{uuid.uuid4().hex}"
    path = f"{root.rstrip('/')}/files/batch={batch}"
    unread_files(spark, root, bars).write.parquet(path)
    files = spark.read.schema("source_file string, rows bigint, content bigint").parquet(path)
    if files.isEmpty():
        return False
    return merge_bars(spark, root, batch, bars.join(files.select("source_file"), "source_file", "left_semi"))


def merge_bars(spark: SparkSession, root: str, batch_id: str, bars: DataFrame) -> bool:
    """Validates raw price bars and merges them into the history as one committed batch.

    Only the months (of ``ds``) that the batch touches are rewritten: their current rows and
    the batch's valid rows are reduced to one row per key and written as a new version of
    those months. Returns ``False`` when ``batch_id`` was already committed, in which case
    nothing changes.
    """
    root = root.rstrip("/")
    if is_applied(spark, root, batch_id):
        return False
    head = latest_commit(spark, root)
    version = 0 if head is None else int(head["version"]) + 1
    token = uuid.uuid4().hex
    quarantine = f"{root}/quarantine/{batch_id}-{token}"
    cleaning.quarantine_rows(bars).write.parquet(quarantine)
    month = F.date_format(F.col("ds"), "yyyy-MM")
    incoming = cleaning.valid_bar_rows(bars)
    staged = f"{root}/incoming/{batch_id}-{token}"
    incoming.withColumn("month", month).write.partitionBy("month").parquet(staged)
    incoming = spark.read.schema(f"{EMPTY_SCHEMA}, month string").parquet(staged)
    months = sorted(r["month"] for r in incoming.select("month").distinct().collect())
    snapshot = f"{root}/snapshots/{version:012d}-{token}"
    if months:
        current = _read(spark, month_paths(spark, root, months))
        merged = current.unionByName(incoming.drop("month"))
        latest = cleaning.latest_per_day(merged, ["venue", "symbol"])
        latest.withColumn("month", month).write.partitionBy("month").parquet(snapshot)
    spark.createDataFrame([(version, batch_id, snapshot, quarantine, months)], LOG_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(f"{root}/_log")
    return True
