"""Strict parsing of export close times such as ``2025-11-21T23:59:59.999Z``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted close-time layout: four-digit year, literal T, three fraction digits and a
# literal trailing Z (not a zone shift). Hours, minutes and seconds are range-checked here; the
# calendar date is checked by a strict date parse.
EXPORT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z\z"
EXPORT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def is_export_time(c: Column) -> Column:
    """True when ``c`` is exactly an export close time on a real calendar date; never null."""
    shaped = c.rlike(EXPORT_TIME_PATTERN)
    real_date = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd").isNotNull()
    return F.coalesce(shaped & real_date, F.lit(False))


def parse_export_time(c: Column) -> Column:
    """Zone-less timestamp of an export close time, or null for any other text."""
    return F.when(is_export_time(c), F.to_timestamp_ntz(c, F.lit(EXPORT_TIME_FORMAT)))


def export_day(c: Column) -> Column:
    """Midnight of the date of an export close time, or null when it does not parse."""
    return F.when(is_export_time(c), F.to_date(F.substring(c, 1, 10), "yyyy-MM-dd").cast("timestamp_ntz"))


def add_days(ts: Column, days: Column) -> Column:
    """``ts`` moved by a whole number of calendar days, keeping the time of day."""
    return F.timestamp_add("DAY", days, ts)
