"""Tables, hand-off files, the seed, the keyed HTTP source and JDBC."""

from weatherloom.sources.tables import (
    ENVELOPE_FILES_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
    RESPONSES_SCHEMA,
    RULES_SCHEMA,
    SEED_SCHEMA,
    read_raw,
    read_table,
    table_path,
)

__all__ = [
    "ENVELOPE_FILES_SCHEMA",
    "RAW_COLUMNS",
    "RAW_SCHEMA",
    "RESPONSES_SCHEMA",
    "RULES_SCHEMA",
    "SEED_SCHEMA",
    "read_raw",
    "read_table",
    "table_path",
]
