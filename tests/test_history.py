"""The persistent price history: batch order and size, reruns, stops and streams give one table."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quillcast.plans import prices, reference_sql
from quillcast.sources import history
from quillcast.streaming.price_stream import start_price_stream

KEYS = ["venue", "symbol", "ds"]


def _loads(spark, data_dir, n):
    bars = prices.price_bars(spark, data_dir)
    load = F.pmod(F.xxhash64(F.coalesce(F.col("source_file"), F.lit(""))), F.lit(n))
    return [(f"load-{n}-{b}", bars.where(load == b)) for b in range(n)]


def test_order_rerun_and_restart_leave_the_same_table(spark, odd, tmp_path):
    want = prices.clean_price_series(spark, odd).select("venue", "symbol", "ds", "y", "loaded_at")
    loads = _loads(spark, odd, 5)

    reversed_root = str(tmp_path / "reversed")
    for batch_id, rows in reversed(loads):
        history.merge_bars(spark, reversed_root, batch_id, rows)
    assert history.read_history(spark, reversed_root).exceptAll(want).count() == 0
    assert want.exceptAll(history.read_history(spark, reversed_root)).count() == 0

    root = str(tmp_path / "stopped")
    for batch_id, rows in loads[:2]:
        history.merge_bars(spark, root, batch_id, rows)
    # A stop after writing a snapshot but before committing it leaves an orphan folder.
    rows = loads[2][1]
    rows.limit(3).write.parquet(f"{root}/snapshots/999999999999-orphan")
    for batch_id, rows in loads:
        history.merge_bars(spark, root, batch_id, rows)
    assert [history.merge_bars(spark, root, b, r) for b, r in loads] == [False] * 5
    final = history.read_history(spark, root)
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0
    assert spark.read.parquet(f"{root}/_log").count() == 5
    assert history.read_quarantine(spark, root).count() == prices.cleaning.quarantine_rows(prices.price_bars(spark, odd)).count()


def test_stream_restart_with_late_and_repeated_rows(spark, odd, tmp_path):
    table = pq.read_table(f"{odd}/price_bars.parquet")
    half = table.num_rows // 2
    src = tmp_path / "incoming"
    src.mkdir()
    pq.write_table(table.slice(0, half), src / "part-0.parquet")
    root, ckpt = str(tmp_path / "history"), str(tmp_path / "checkpoint")
    start_price_stream(spark, str(src), root, ckpt).awaitTermination()
    first = history.read_history(spark, root).count()
    # The second file repeats the first half and adds the rest, as a late re-export would.
    pq.write_table(table.slice(0, table.num_rows), src / "part-1.parquet")
    start_price_stream(spark, str(src), root, ckpt).awaitTermination()
    start_price_stream(spark, str(src), root, ckpt).awaitTermination()
    got = history.read_history(spark, root)
    want = prices.clean_price_series(spark, odd).select(*got.columns)
    assert first <= got.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.parquet(f"{root}/_log").select("batch_id").distinct().count() == spark.read.parquet(f"{root}/_log").count()


def test_a_late_load_rewrites_only_its_months(spark, odd, tmp_path):
    bars = prices.price_bars(spark, odd)
    root = str(tmp_path / "months")
    history.merge_bars(spark, root, "all", bars)
    valid = prices.cleaning.valid_bar_rows(bars)
    last_month = valid.agg(F.max(F.date_format("ds", "yyyy-MM"))).first()[0]
    late = bars.where(F.substring("time_close", 1, 7) == last_month)
    before = set(history.month_paths(spark, root))
    history.merge_bars(spark, root, "late", late)
    after = set(history.month_paths(spark, root))
    changed = after - before
    assert len(changed) == 1 and changed.pop().endswith(f"month={last_month}")
    assert spark.read.parquet(f"{root}/_log").where("batch_id = 'late'").first()["months"] == [last_month]


def _differs(a, b) -> int:
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def test_later_runs_take_in_new_and_changed_files(spark, odd, tmp_path):
    bars = prices.price_bars(spark, odd)
    first = F.pmod(F.xxhash64("source_file"), F.lit(3)) == 0
    for name, rows in (("some", bars.where(first | (F.col("line_no") % 2 == 0))), ("all", bars)):
        rows.write.parquet(str(tmp_path / name / "price_bars.parquet"))
    root = str(tmp_path / "history")
    for name in ("some", "all", "all"):
        got = prices.upsert_price_history(spark, str(tmp_path / name), root=root)
        want = prices.clean_price_series(spark, str(tmp_path / name)).select(*got.columns)
        assert _differs(got, want) == 0
    assert spark.read.parquet(f"{root}/_log").count() == 2


def test_only_new_files_of_the_table_are_read(spark, odd, tmp_path):
    bars = prices.price_bars(spark, odd)
    table, root = str(tmp_path / "price_bars.parquet"), str(tmp_path / "history")
    half = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(2))
    bars.where(half == 0).repartition(2).write.parquet(table)
    prices.upsert_price_history(spark, str(tmp_path), root=root)
    assert history.new_table_files(spark, root, spark.read.parquet(table)).count() == 0
    bars.where(half == 1).coalesce(1).write.mode("append").parquet(table)
    assert history.new_table_files(spark, root, spark.read.parquet(table)).count() == 1
    for _ in range(2):
        got = prices.upsert_price_history(spark, str(tmp_path), root=root)
        assert _differs(got, prices.clean_price_series(spark, odd).select(*got.columns)) == 0
    assert spark.read.parquet(f"{root}/_log").count() == 2


def test_another_stream_adds_to_an_existing_history(spark, odd, tmp_path):
    bars = prices.price_bars(spark, odd)
    root = str(tmp_path / "history")
    for part in (0, 1):
        folder = str(tmp_path / f"bars{part}")
        bars.where(F.pmod(F.xxhash64("source_file"), F.lit(2)) == part).write.parquet(folder)
        start_price_stream(spark, folder, root, str(tmp_path / f"checkpoint{part}")).awaitTermination()
    got = history.read_history(spark, root)
    assert _differs(got, prices.clean_price_series(spark, odd).select(*got.columns)) == 0


def test_stream_of_a_table_stored_as_a_folder(spark, odd, tmp_path):
    prices.price_bars(spark, odd).repartition(3).write.parquet(str(tmp_path / "price_bars.parquet"))
    got = prices.stream_price_bars(spark, str(tmp_path))
    assert _differs(got, prices.clean_price_series(spark, odd).select(*got.columns)) == 0


def test_close_times_and_symbols_are_cleaned_exactly(spark, tmp_path):
    # Made-up bars: a line break after the time makes it invalid; a tab around a symbol does not count.
    good = "2025-11-21T23:59:59.999Z"
    rows = [("x", "\tabc-usd ", good, 1.0), ("x", "ABC-USD", good + "\n", 2.0), ("x", "ABC-USD\n", good.replace("21T", "22T"), 3.0)]
    bars = spark.createDataFrame(rows, "venue string, symbol string, time_close string, close double")
    bars = bars.withColumn("loaded_at", F.lit("2026-01-01").cast("timestamp_ntz")).withColumn("source_file", F.lit("f"))
    bars.write.parquet(str(tmp_path / "price_bars.parquet"))
    clean = prices.clean_price_series(spark, str(tmp_path)).orderBy("ds").collect()
    assert [(r.symbol, r.y) for r in clean] == [("ABC-USD", 1.0), ("ABC-USD", 3.0)]
    report = prices.quarantine_report(spark, str(tmp_path)).collect()
    assert [(r.symbol, r.reason, r["rows"]) for r in report] == [("ABC-USD", "bad_time", 1)]
    times = {r.raw: r.ts for r in prices.parse_timestamp(spark, str(tmp_path)).collect()}
    assert times[good + "\n"] is None and times[good] is not None
