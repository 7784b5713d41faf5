"""Calendar attributes of zone-less timestamps (session zone pinned to UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month and day names are padded with blanks to the longest name.
NAME_WIDTH = 9


def day_of_week(ts: Column) -> Column:
    """Sunday 0 to Saturday 6."""
    return F.dayofweek(ts) - 1


def is_weekend(ts: Column) -> Column:
    """True on Saturday and Sunday; False (not NULL) for a NULL timestamp."""
    return F.coalesce(day_of_week(ts).isin(0, 6), F.lit(False))


def month_name(ts: Column) -> Column:
    return F.rpad(F.date_format(ts, "MMMM"), NAME_WIDTH, " ")


def day_name(ts: Column) -> Column:
    return F.rpad(F.date_format(ts, "EEEE"), NAME_WIDTH, " ")


def calendar_columns(ts: Column) -> list[Column]:
    """hour, day, month, year, day_of_week, is_weekend, month_name, day_name."""
    return [
        F.hour(ts).alias("hour"),
        F.dayofmonth(ts).alias("day"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
        day_of_week(ts).alias("day_of_week"),
        is_weekend(ts).alias("is_weekend"),
        month_name(ts).alias("month_name"),
        day_name(ts).alias("day_name"),
    ]
