"""Calendar attributes of a wall-clock timestamp, as built-in column expressions.

All functions take a ``timestamp_ntz`` column, so no session time zone shifts
the value, and all return NULL for a NULL timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day(ts: Column) -> Column:
    """Day of the month, 1-31."""
    return F.dayofmonth(ts)


def day_of_week(ts: Column) -> Column:
    """Weekday number with Sunday = 1 through Saturday = 7."""
    return F.dayofweek(ts)


def weekday_name(ts: Column) -> Column:
    """Full English weekday name, e.g. ``Sunday``."""
    return F.date_format(ts, "EEEE")


def month(ts: Column) -> Column:
    """Month number, 1-12."""
    return F.month(ts)


def month_name(ts: Column) -> Column:
    """Full English month name, unpadded, e.g. ``January``."""
    return F.date_format(ts, "MMMM")


def year(ts: Column) -> Column:
    """Calendar year (not the ISO week-based year)."""
    return F.year(ts)


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number: 2021-01-03 is week 53, 2024-12-30 week 1."""
    return F.weekofyear(ts)


def quarter(ts: Column) -> Column:
    """Quarter, the ceiling of month / 3."""
    return F.quarter(ts)


def calendar_columns(ts: Column) -> list[Column]:
    """The eight calendar attributes of the date dimension, in order."""
    return [
        day(ts).cast("int").alias("Day"),
        day_of_week(ts).cast("int").alias("DayOfWeek"),
        weekday_name(ts).alias("DayOfWeekString"),
        month(ts).cast("int").alias("Month"),
        month_name(ts).alias("MonthString"),
        year(ts).cast("int").alias("Year"),
        iso_week(ts).cast("int").alias("Week"),
        quarter(ts).cast("int").alias("Quarter"),
    ]
