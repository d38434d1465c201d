"""Price export files stored whole, one row per file: reader choice, delimiter sniffing, parsing.

The input is a table of ``file_path, content``. Each file's text is split into numbered lines
with ``posexplode`` and every line is split into fields by a quote-aware regular expression, so
parsing is built-in SQL expressions spread over the files' partitions; no file passes through
the driver. Files that lie in a folder are read in ranges instead (:func:`scan_export_folder`), so one
file may be of any size. Quoting follows CSV: a quoted field may hold the separator and ``""`` stands for
one quote.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillcast.functions.timestamps import parse_export_time

# Header of a price export file, in order.
EXPORT_COLUMNS = [
    "timeOpen", "timeClose", "timeHigh", "timeLow", "name", "open",
    "high", "low", "close", "volume", "marketCap", "timestamp",
]

# Delimiters tried for text files, in order of preference on ties.
SNIFF_DELIMITERS = [",", ";", "\t", "|", " "]

# Reader by lower-cased file extension.
READERS = {"csv": "csv", "txt": "text", "xls": "excel", "xlsx": "excel", "pkl": "pickle"}

MISSING_TOKENS = ["NA", ""]

BOM_PATTERN = "^\ufeff"


def extension(path: Column) -> Column:
    """Lower-cased text after the last dot of the file name, or empty when there is none."""
    name = F.element_at(F.split(path, "/"), -1)
    return F.when(name.contains("."), F.lower(F.element_at(F.split(name, r"\."), -1))).otherwise(F.lit(""))


def reader_for(ext: Column) -> Column:
    """Reader name for an extension, null for unknown ones."""
    out = None
    for e, r in READERS.items():
        out = F.when(ext == e, F.lit(r)) if out is None else out.when(ext == e, F.lit(r))
    return out


def _field_pattern(sep: str) -> str:
    # Possessive runs keep the matcher from stacking one frame per character, so quoted
    # fields thousands of characters long do not overflow the JVM stack.
    s = re.escape(sep)
    return f'{s}("(?:[^"]++|"")*+"|[^{s}]*+)'


def split_fields(line: Column, sep: str) -> Column:
    """CSV fields of one line for a fixed separator, outer quotes kept.

    A separator is put before the line, so that every match has one and an empty first field counts.
    """
    return F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(_field_pattern(sep)), 1)


def split_fields_by(line: Column, sep: Column, choices: Sequence[str]) -> Column:
    """CSV fields of one line, the separator being one of ``choices`` chosen per row."""
    out = None
    for c in choices:
        out = F.when(sep == c, split_fields(line, c)) if out is None else out.when(sep == c, split_fields(line, c))
    return out


def unquote(field: Column) -> Column:
    """A field's text: outer quotes removed and doubled quotes made single."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), '"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def missing_to_null(text: Column) -> Column:
    """Null for the tokens that stand for a missing value."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def file_lines(files: DataFrame) -> DataFrame:
    """Numbered lines of each file: ``file_path, line_no, line``.

    A leading byte-order mark and the carriage return of Windows line ends are removed; line
    numbers count every line, blank ones included, from 1.
    """
    body = F.regexp_replace(F.col("content"), BOM_PATTERN, "")
    exploded = files.select("file_path", F.posexplode(F.split(body, "\n")).alias("_pos", "_raw"))
    return exploded.select(
        "file_path",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace(F.col("_raw"), "\r$", "").alias("line"),
    )


def is_blank(line: Column) -> Column:
    return F.trim(line, F.lit(" \t")) == ""


def _computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that later expressions read instead of repeating its computation.

    The optimizer copies a plain column's expression into everything that uses it, but not the
    output of a generator.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def file_headers(files: DataFrame) -> DataFrame:
    """Per file: extension, reader, header line (the first non-blank line) and its number."""
    body = F.regexp_replace(F.col("content"), BOM_PATTERN, "")
    lines = F.transform(F.split(body, "\n"), lambda l: F.regexp_replace(l, "\r$", ""))
    staged = _computed_once(files.select("file_path", "content"), "_lines", lines).drop("content")
    content = F.filter(F.col("_lines"), lambda l: ~is_blank(l))
    pos = F.array_position(F.transform(F.col("_lines"), lambda l: ~is_blank(l)), True)
    ext = extension(F.col("file_path"))
    return staged.select(
        "file_path",
        ext.alias("ext"),
        reader_for(ext).alias("reader"),
        F.when(pos > 0, F.element_at(F.col("_lines"), pos.cast("int"))).alias("header"),
        pos.cast("int").alias("header_no"),
        F.greatest(F.size(content) - 1, F.lit(0)).cast("bigint").alias("data_lines"),
        "_lines",
    )


def load_table(files: DataFrame) -> DataFrame:
    """Reader per stored file by extension; unknown extensions are reported, not failed."""
    h = file_headers(files)
    return h.select(
        "file_path",
        "reader",
        F.when(F.col("reader").isNotNull(), F.col("data_lines")).alias("data_lines"),
        F.when(F.col("reader").isNull(), F.lit("unknown extension")).alias("error"),
    )


def sniff_delimiter(header: Column, choices: Sequence[str] = SNIFF_DELIMITERS) -> Column:
    """The delimiter that splits ``header`` into the most fields, the earlier one on ties."""
    best = F.lit(choices[0])
    best_n = F.size(split_fields(header, choices[0]))
    for c in choices[1:]:
        n = F.size(split_fields(header, c))
        best = F.when(n > best_n, F.lit(c)).otherwise(best)
        best_n = F.greatest(n, best_n)
    return best


def _choose_delimiters(files: DataFrame, sep: str) -> DataFrame:
    h = file_headers(files)
    delim = F.when(F.col("reader") == "csv", F.lit(sep)).when(F.col("reader") == "text", sniff_delimiter(F.col("header")))
    return _computed_once(h, "delimiter", delim)


def _header_names(h: DataFrame, choices: Sequence[str]) -> DataFrame:
    names = F.transform(split_fields_by(F.col("header"), F.col("delimiter"), choices), lambda f: F.trim(unquote(f)))
    return _computed_once(h, "names", names)


def parsed_lines(files: DataFrame, sep: str = ";", readers: Sequence[str] = ("csv", "text")) -> tuple[DataFrame, DataFrame]:
    """Split the data lines of accepted text-like files into fields.

    Returns ``(lines, headers)``: ``lines`` has ``file_path, line_no, delimiter, names, fields``
    for every non-blank data line, the file's header names carried along so no join back to
    the files is needed; ``headers`` has per-file ``reader, delimiter, names``.
    """
    choices = list(dict.fromkeys([sep, *SNIFF_DELIMITERS]))
    h = _header_names(_choose_delimiters(files, sep), choices)
    h = h.where(F.col("reader").isin(*readers))
    # Lines are exploded from the same row that holds the header, so no join is needed.
    lines = h.select("file_path", "header_no", "delimiter", "names", F.posexplode("_lines").alias("_pos", "line"))
    lines = lines.withColumn("line_no", (F.col("_pos") + 1).cast("int"))
    return _data_fields(lines, choices), h.drop("_lines")


def _data_fields(lines: DataFrame, choices: Sequence[str]) -> DataFrame:
    """Fields of the non-blank lines after each file's header."""
    lines = lines.where((F.col("line_no") > F.col("header_no")) & ~is_blank(F.col("line")))
    fields = F.transform(split_fields_by(F.col("line"), F.col("delimiter"), choices), unquote)
    return _computed_once(lines, "fields", fields).select("file_path", "line_no", "delimiter", "names", "fields")


def _field(names: str, name: str) -> Column:
    idx = F.array_position(F.col(names), name)
    return F.when(idx > 0, F.get(F.col("fields"), (idx - 1).cast("int")))


def scan_exports(files: DataFrame, reader: str, sep: str = ";") -> DataFrame:
    """Typed rows of export files read by ``reader`` ('csv' or 'text') with the export header.

    Files whose header is not the twelve export names are skipped, as are lines with another
    field count. ``NA`` or an empty field is null; timestamps stay text.
    """
    return _typed_rows(parsed_lines(files, sep, readers=[reader])[0])


def _typed_rows(lines: DataFrame) -> DataFrame:
    good = F.coalesce(F.col("names") == F.array(*[F.lit(c) for c in EXPORT_COLUMNS]), F.lit(False))
    rows = lines.where(good & (F.size("fields") == len(EXPORT_COLUMNS)))

    return rows.select("file_path", "line_no", "delimiter", *export_columns(lambda name: missing_to_null(_field("names", name))))


def export_columns(text) -> list[Column]:
    """Typed export columns from ``text(header_name)``, the field's text or null.

    Prices and volumes become doubles (null when not a number); timestamps stay text.
    """

    def number(name: str) -> Column:
        return text(name).try_cast("double")

    return [
        text("timeOpen").alias("time_open"),
        text("timeClose").alias("time_close"),
        text("timeHigh").alias("time_high"),
        text("timeLow").alias("time_low"),
        text("name").alias("name"),
        number("open").alias("open"),
        number("high").alias("high"),
        number("low").alias("low"),
        number("close").alias("close"),
        number("volume").alias("volume"),
        number("marketCap").alias("market_cap"),
        text("timestamp").alias("stamp"),
    ]


def scan_csv(files: DataFrame, sep: str = ";") -> DataFrame:
    """Rows of the ``.csv`` exports split on ``sep``."""
    return scan_exports(files, "csv", sep).drop("delimiter")


def scan_sniffed_text(files: DataFrame) -> DataFrame:
    """Rows of the ``.txt`` exports, each file's delimiter detected from its header."""
    return scan_exports(files, "text").select("file_path", "line_no", "delimiter", "time_close", "name", "close")


def _numbered_lines(spark: SparkSession, path: str, sep: str, choices: Sequence[str]) -> DataFrame:
    """Lines of stored files with their numbers, and each file's reader, delimiter and header names.

    A file is read in ranges by many tasks, and a line that crosses the end of a range belongs to
    the range it starts in. Lines of a range have consecutive ids, so their numbers follow from
    the number of lines in the ranges before. That is one small row a range, which Spark sends to
    the lines unless there are very many files.
    """
    read = spark.read.option("lineSep", "\n").text(path)
    text = F.regexp_replace(F.regexp_replace("value", "\r$", ""), BOM_PATTERN, "")
    lines = read.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("id"), text.alias("line"),
    )
    head = F.min(F.when(~is_blank(F.col("line")), F.struct("id", "line")))
    ranges = lines.groupBy("file_path", "range").agg(F.min("id").alias("first"), F.count("*").alias("lines"), head.alias("head"))
    before = Window.partitionBy("file_path").orderBy("range")
    start = F.coalesce(F.sum("lines").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("first") + 1
    ranges = ranges.withColumn("start", start)
    header = F.when(F.col("head").isNotNull(), F.struct((F.col("start") + F.col("head.id")).alias("no"), F.col("head.line").alias("line")))
    whole = before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = ranges.withColumn("header", F.first(header, ignorenulls=True).over(whole))
    reader = reader_for(extension(F.col("file_path")))
    ranges = ranges.select("file_path", "range", "start", reader.alias("reader"), F.col("header.line").alias("header"), F.col("header.no").alias("header_no"))
    delimiter = F.when(F.col("reader") == "csv", F.lit(sep)).when(F.col("reader") == "text", sniff_delimiter(F.col("header")))
    ranges = _header_names(_computed_once(ranges, "delimiter", delimiter), choices)
    ranges = ranges.where(F.col("reader").isin("csv", "text")).drop("reader", "header")
    return lines.join(ranges, ["file_path", "range"]).withColumn("line_no", F.col("start") + F.col("id"))


def scan_export_folder(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Typed rows of all ``.csv`` and ``.txt`` export files at ``path``, a folder, a file or a pattern.

    Rows are those of :func:`scan_exports`, with a long ``line_no``. Files are read where they lie, in
    ranges of ``spark.sql.files.maxPartitionBytes``, so a file may be larger than a task's memory. A
    line break always ends a row, within quotes too.
    """
    choices = list(dict.fromkeys([sep, *SNIFF_DELIMITERS]))
    return _typed_rows(_data_fields(_numbered_lines(spark, path, sep, choices), choices))


def ingest_price_exports(files: DataFrame, sep: str = ";") -> tuple[DataFrame, DataFrame]:
    """Parse whole export files into typed price rows and list the rejected files.

    Returns ``(rows, rejected)``. ``rows``: ``file_path, line_no, ds, close, name, valid`` for
    every non-blank data line of an accepted file; ``valid`` is false when the close time or
    close is missing or unparseable, or the field count differs from the header's.
    ``rejected``: ``file_path, reason`` for unknown extensions and headers lacking
    ``timeClose`` or ``close``.
    """
    choices = list(dict.fromkeys([sep, *SNIFF_DELIMITERS]))
    h = _header_names(_choose_delimiters(files, sep), choices)
    has_cols = F.coalesce(F.array_contains("names", "timeClose") & F.array_contains("names", "close"), F.lit(False))
    reason = (
        F.when(~F.col("reader").isin("csv", "text") | F.col("reader").isNull(), F.lit("unknown extension"))
        .when(~has_cols, F.lit("missing columns"))
    )
    h = h.withColumn("reason", reason)
    rejected = h.where(F.col("reason").isNotNull()).select("file_path", "reason")
    lines, _ = parsed_lines(files, sep)
    rows = lines.where(has_cols)
    same_count = F.size("fields") == F.size("names")
    ds = parse_export_time(_field("names", "timeClose"))
    close = missing_to_null(_field("names", "close")).try_cast("double")
    name = _field("names", "name")
    out = rows.select(
        "file_path", "line_no", ds.alias("ds"), close.alias("close"), name.alias("name"), same_count.alias("_same")
    )
    valid = F.col("_same") & F.col("ds").isNotNull() & F.col("close").isNotNull()
    out = out.select("file_path", "line_no", "ds", "close", "name", F.coalesce(valid, F.lit(False)).alias("valid"))
    return out, rejected
