"""Value transforms: missing-value tests, logarithms, clipping and image flattening."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(c: Column, is_double: bool = True) -> Column:
    """Null, or NaN for floating columns; never null itself."""
    if is_double:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def valid_number(c: Column) -> Column:
    """``c`` where it is neither null nor NaN, else null."""
    return F.when(~F.isnan(c), c)


def log_value(c: Column) -> Column:
    """Natural logarithm for positive values; null for zero, negative or missing ones."""
    return F.when(c > 0, F.ln(c))


def exp_value(c: Column) -> Column:
    """Back from the log scale, with no bias correction."""
    return F.exp(c)


def clip_non_negative(c: Column) -> Column:
    """Raise negative values to zero; nulls and NaN stay as they are."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def is_square_image(c: Column, side: int = 8) -> Column:
    """True when ``c`` holds exactly ``side`` rows of ``side`` values; never null."""
    return F.coalesce(
        (F.size(c) == side) & F.forall(c, lambda row: F.coalesce(F.size(row) == side, F.lit(False))),
        F.lit(False),
    )


def flatten_and_scale(c: Column, scale: float = 16.0) -> Column:
    """Row-major flattening of an image, each value divided by ``scale``, as single precision."""
    return F.transform(F.flatten(c), lambda v: (v / F.lit(scale)).cast("float"))
