"""Removal of secrets from text that leaves the fetch step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An 'access_key=' value runs up to the next '&', blank, ')' or the end.
ACCESS_KEY_VALUE = r"access_key=[^&\s)]*"
REDACTED = "access_key=REDACTED"


def redact_access_key(text: Column) -> Column:
    """Replace every access_key value by REDACTED; NULL stays NULL."""
    return F.regexp_replace(text, ACCESS_KEY_VALUE, REDACTED)


def redact_text(text: str | None) -> str | None:
    """The same rule for a Python string (used by the HTTP source)."""
    import re

    if text is None:
        return None
    return re.sub(ACCESS_KEY_VALUE, REDACTED, text)
