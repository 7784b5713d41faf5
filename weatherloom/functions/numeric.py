"""Decimal rounding of averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, scale: int = 2) -> Column:
    """Round on the decimal value, half away from zero, returned as DOUBLE.

    Rounding a DOUBLE directly rounds its binary value (1.005 is 1.00499...);
    the value is first taken as DECIMAL(38,10), as a SQL ``x::numeric`` would.
    """
    return F.round(x.cast("decimal(38,10)"), scale).cast("double")
