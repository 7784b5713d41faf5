"""Column expressions: JSON text leaves, strict casts, keys, calendar, rounding."""

from weatherloom.functions.calendar import calendar_columns, day_of_week, is_weekend
from weatherloom.functions.casts import convertible, to_double, to_int, to_number
from weatherloom.functions.documents import (
    add_top_level_member,
    first_element,
    parse_text_leaves,
    path_present,
    starts_as_object,
    strict_json_ok,
    strict_variant,
    text_leaf_schema,
    top_level_keys,
    variant_of,
    variant_text,
)
from weatherloom.functions.keys import reading_key, time_key, timestamp_text
from weatherloom.functions.numeric import round_half_away
from weatherloom.functions.redact import redact_access_key
from weatherloom.functions.timefmt import (
    format_iso_local,
    hours_before,
    instant,
    parse_iso_local,
    seconds_between,
)

__all__ = [
    "add_top_level_member",
    "calendar_columns",
    "convertible",
    "day_of_week",
    "first_element",
    "format_iso_local",
    "hours_before",
    "instant",
    "is_weekend",
    "parse_iso_local",
    "parse_text_leaves",
    "path_present",
    "reading_key",
    "redact_access_key",
    "round_half_away",
    "seconds_between",
    "starts_as_object",
    "strict_json_ok",
    "strict_variant",
    "text_leaf_schema",
    "time_key",
    "timestamp_text",
    "to_double",
    "to_int",
    "to_number",
    "top_level_keys",
    "variant_of",
    "variant_text",
]
