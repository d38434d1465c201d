"""Table profiles and previews: missing counts, column summaries, heads, pair-plot points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from quillcast.functions.values import is_missing


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``position, column, data_type, non_null, missing``.

    ``non_null`` counts values that are not null (NaN counts); ``missing`` counts nulls, and
    NaN in floating columns. One aggregate pass computes every column's counts; the result is
    unpivoted with ``inline``, so no join is needed.
    """
    aggs = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count(c).alias(f"_nn{i}"))
        aggs.append(F.count_if(is_missing(c, _is_floating(df, field.name))).alias(f"_ms{i}"))
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(field.name).alias("column"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").cast("bigint").alias("non_null"),
            F.col(f"_ms{i}").cast("bigint").alias("missing"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return one.select(F.inline(F.array(*rows)))


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing values (null, or NaN in floating columns) per column."""
    return column_profile(df).select("column", "missing")


def column_info(df: DataFrame) -> DataFrame:
    """Position, name, type and non-null count per column, like a frame summary."""
    return column_profile(df).select("position", "column", "data_type", "non_null")


def head(df: DataFrame, n: int, order_by: str) -> DataFrame:
    """The ``n`` rows with the smallest ``order_by``."""
    return df.orderBy(F.asc_nulls_last(order_by)).limit(int(n))


def leading_columns(df: DataFrame, k: int) -> DataFrame:
    """The first ``k`` columns by stored position."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns[: max(int(k), 0)]])


def pair_grid(df: DataFrame, id_col: str, columns: Sequence[str], label: str) -> DataFrame:
    """Points for every ordered pair of different columns where both values are present."""
    pairs = [
        F.struct(
            F.lit(a).alias("x_col"), F.lit(b).alias("y_col"),
            F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"),
        )
        for a in columns
        for b in columns
        if a != b
    ]
    exploded = df.select(id_col, label, F.inline(F.array(*pairs)))
    present = ~is_missing(F.col("x")) & ~is_missing(F.col("y"))
    return exploded.where(present).select(id_col, "x_col", "y_col", "x", "y", label)


def scan_labeled(df: DataFrame, id_col: str, features: Sequence[str], label: str, class_name: str | None = None) -> DataFrame:
    """``id, features array<double>, label[, class_name]`` from any labelled table."""
    cols = [F.col(id_col).alias("id"), F.array(*[F.col(c).cast("double") for c in features]).alias("features"), F.col(label).alias("label")]
    if class_name:
        cols.append(F.col(class_name).alias("class_name"))
    return df.select(*cols)


def standard_scale(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Each column as ``(x - mean) / population deviation`` over its present values.

    The statistics are one aggregate row (two numbers per column) brought to the driver and
    applied as literals, so the scaling pass is a plain projection with no join.
    """
    aggs = []
    for c in columns:
        v = F.when(~is_missing(F.col(c)), F.col(c))
        aggs += [F.avg(v).alias(f"m_{c}"), F.stddev_pop(v).alias(f"s_{c}")]
    stats = df.agg(*aggs).first()
    out = [F.col(k) for k in keep]
    for c in columns:
        mean, dev = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or dev is None or dev == 0:
            out.append(F.lit(None).cast("double").alias(c))
        else:
            v = F.when(~is_missing(F.col(c)), F.col(c))
            out.append(((v - F.lit(mean)) / F.lit(dev)).alias(c))
    return df.select(*out)
