"""ISO-8601 local date-time text, and differences between instants."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DDTHH:MM:SS with an optional fraction of one to six digits.
ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\z"


def parse_iso_local(text: Column) -> Column:
    """ISO-8601 local date-time text to TIMESTAMP_NTZ; NULL for any other text."""
    return F.when(text.rlike(ISO_LOCAL), text.try_cast("timestamp_ntz"))


def format_iso_local(ts: Column) -> Column:
    """TIMESTAMP_NTZ to 'YYYY-MM-DDTHH:MM:SS', plus a six-digit fraction when not zero."""
    full = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"[.]000000$", "")


def instant(value: str | datetime | None) -> Column:
    """A TIMESTAMP_NTZ literal from text such as '2024-03-31 00:00:00'.

    ``None`` means the current time of the session (its local clock, which
    ``configure_session`` pins to UTC), fixed once per query.
    """
    if value is None:
        return F.localtimestamp()
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as DOUBLE, microseconds included."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1_000_000.0)


def hours_before(as_of: Column, hours: int) -> Column:
    return as_of - F.make_dt_interval(hours=F.lit(hours))
