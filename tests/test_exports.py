"""Export-file parsing edge cases that the stored tables only touch lightly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quillcast.plans import prices
from quillcast.sources import exports


def test_long_quoted_fields_split_without_overflow(spark):
    long_name = "x" * 5000 + ';"inner"' + "y" * 5000
    quoted = '"' + long_name.replace('"', '""') + '"'
    df = spark.createDataFrame([(f"a;{quoted};c",)], "line string")
    fields = df.select(F.transform(exports.split_fields(F.col("line"), ";"), exports.unquote).alias("f")).first()["f"]
    assert fields == ["a", long_name, "c"]


def test_empty_and_quoted_separator_fields(spark):
    df = spark.createDataFrame([('1;;"a;b";',)], "line string")
    fields = df.select(F.transform(exports.split_fields(F.col("line"), ";"), exports.unquote).alias("f")).first()["f"]
    assert fields == ["1", "", "a;b", ""]


HEADER = "timeOpen;timeClose;timeHigh;timeLow;name;open;high;low;close;volume;marketCap;timestamp"


def _made_up_exports(spark, folder):
    """Two made-up export files with the cases that whole-file parsing must get right."""
    lines = [
        ";2025-11-21T23:59:59.999Z;;;\"A;\"\"B\"\"\";1;2;0.5;1.5;NA;7;s",  # empty first field, quoted separator
        "o;2025-11-22T23:59:59.999Z;h;l;;1;2;0.5;NA;3;;s",
        "too;few;fields",
        "",
        "o;not a date;h;l;N;1;2;0.5;2.5;3;7;",
    ]
    text = "\ufeff" + "\r\n".join([HEADER, *lines]) + "\r\n"
    files = [("a/x.CSV", text), ("a/y.txt", text.replace(";", "|").replace('"A|', '"A;')), ("a/z.json", "{}")]
    spark.createDataFrame(files, "file_path string, content string").write.parquet(f"{folder}/export_files.parquet")
    return str(folder)


def test_export_lines_by_value(spark, tmp_path):
    data = _made_up_exports(spark, tmp_path)
    rows = prices.scan_csv(spark, data).orderBy("line_no").collect()
    assert [(r.line_no, r.time_open, r.name, r.close, r.volume, r.market_cap, r.stamp) for r in rows] == [
        (2, None, 'A;"B"', 1.5, None, 7.0, "s"),
        (3, "o", None, None, 3.0, None, "s"),
        (6, "o", "N", 2.5, 3.0, 7.0, None),
    ]
    rows = prices.scan_sniffed_text(spark, data).orderBy("line_no").collect()
    assert [(r.line_no, r.delimiter, r.name, r.close) for r in rows] == [(2, "|", 'A;"B"', 1.5), (3, "|", None, None), (6, "|", "N", 2.5)]
    rows = prices.ingest_price_exports(spark, data).where("file_path = 'a/x.CSV'").orderBy("line_no").collect()
    assert [(r.line_no, str(r.ds)[:10], r.close, r.valid) for r in rows] == [
        (2, "2025-11-21", 1.5, True), (3, "2025-11-22", None, False), (4, "None", None, False), (6, "None", 2.5, False),
    ]


def test_files_are_split_once(spark, tmp_path):
    plan = prices.scan_csv(spark, _made_up_exports(spark, tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("(content") <= 2 and plan.count("regexp_extract_all") < 30


@pytest.mark.parametrize("range_bytes", [97, 1000, 128 << 20])
def test_files_read_in_ranges_equal_files_read_whole(spark, tmp_path, range_bytes):
    # Made-up files: quoted separators, long names, blank lines first and between, and characters of several bytes.
    header = "\ufeff\n \n" + HEADER
    rows = [f'o;2025-11-22T23:59:59.999Z;h;l;"Ä;""{i}""{"é" * (i % 90)}";1;2;0.5;{i};3;;s' for i in range(200)]
    texts = {"big.csv": "\r\n".join([header, *rows[:50], "", *rows[50:]]), "tabs.TXT": "\n".join([HEADER, *rows[:9]]).replace(";", "\t") + "\n"}
    texts |= {"empty.csv": "", "blank.csv": "\n\n", "head.csv": HEADER, "other.json": "{}", "wrong.csv": "a;b\n1;2"}
    folder = tmp_path / "exports"
    folder.mkdir()
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    files = spark.createDataFrame(list(texts.items()), "file_path string, content string")
    whole = exports.scan_exports(files, "csv").unionByName(exports.scan_exports(files, "text"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", range_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        found = exports.scan_export_folder(spark, str(folder))
        rows_found = [(r.file_path.rsplit("/", 1)[1], *r[1:]) for r in found.collect()]
        if range_bytes == 97:
            assert spark.read.text(str(folder)).rdd.getNumPartitions() > 50
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(rows_found) == 209
    assert sorted(rows_found, key=lambda r: r[:2]) == sorted((tuple(r) for r in whole.collect()), key=lambda r: r[:2])
