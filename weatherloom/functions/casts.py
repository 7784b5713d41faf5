"""Text to number conversions with the strictness of SQL casts.

A document field is first read as text (JSON numbers and quoted numbers alike)
and then typed.  Lenient conversion gives NULL for text that would make a
strict cast fail; strict conversion raises instead, failing the whole job as a
database rebuild would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  No blanks or line breaks, no NaN or Infinity.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer: optional sign and digits only ('3.7', '1013.5', '61%' and '' fail).
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

PATTERNS = {"double": DECIMAL_NUMBER, "int": SIGNED_DIGITS}


def convertible(text: Column, sql_type: str) -> Column:
    """True when ``text`` converts to ``sql_type`` ('double' or 'int'); NULL for NULL."""
    return text.rlike(PATTERNS[sql_type]) & text.try_cast(sql_type).isNotNull()


def to_number(text: Column, sql_type: str, strict: bool = False) -> Column:
    """Convert text to 'double' or 'int'.

    Lenient: NULL when the text is missing or does not convert.
    Strict: raise on present text that does not convert.
    """
    value = F.when(text.rlike(PATTERNS[sql_type]), text.try_cast(sql_type))
    if not strict:
        return value
    return F.when(
        text.isNotNull() & value.isNull(),
        F.raise_error(F.concat(F.lit(f"invalid input for type {sql_type}: "), text)),
    ).otherwise(value)


def to_double(text: Column, strict: bool = False) -> Column:
    """Decimal-number text to DOUBLE."""
    return to_number(text, "double", strict)


def to_int(text: Column, strict: bool = False) -> Column:
    """Optional sign and digits to INT."""
    return to_number(text, "int", strict)
