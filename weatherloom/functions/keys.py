"""Deterministic surrogate keys.

Keys are MD5 digests of text, so they can be recomputed anywhere from the same
values without a lookup table or a shared sequence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus '.' and the fraction without trailing zeros
    when the microseconds are not zero (the text a SQL ``timestamp::text`` gives)."""
    return ts.cast("timestamp_ntz").cast("string")


def time_key(ts: Column) -> Column:
    """``time_id``: lower-case hex MD5 of the timestamp text; NULL for NULL."""
    return F.md5(timestamp_text(ts))


def reading_key(row_id: Column, ts: Column) -> Column:
    """``weather_id``: MD5 of the row id's decimal text followed by the timestamp text."""
    return F.md5(F.concat(row_id.cast("string"), timestamp_text(ts)))
