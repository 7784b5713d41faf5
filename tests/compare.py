"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["weather_raw", "weather_responses", "weather_envelopes", "city_seed", "quality_rules"]


def data_root(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, Decimal):
        return round(float(value), digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in row) for row in rows]


def assert_same(spark_df, sql: str, root: str, ordered: bool = False, digits: int = 6) -> int:
    """Assert equal columns and equal rows (as multisets unless ``ordered``)."""
    cols, expected = duck_rows(sql, root)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, f"columns {spark_df.columns} != {cols}"
    left, right = normalise(got, digits), normalise(expected, digits)
    if ordered:
        assert left == right, _diff(left, right)
    else:
        assert Counter(left) == Counter(right), _diff(left, right)
    return len(got)


def assert_close(spark_df, sql: str, root: str, key: int = 1, tolerance: float = 1e-9) -> int:
    """Assert equal columns and rows, found by their first ``key`` columns; DOUBLE values may differ by ``tolerance``."""
    cols, expected = duck_rows(sql, root)
    assert list(spark_df.columns) == cols
    wanted = {row[:key]: row for row in expected}
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected) == len(wanted)
    for row in got:
        for left, right in zip(row, wanted[row[:key]], strict=True):
            if isinstance(left, float) and isinstance(right, float):
                assert abs(left - right) <= tolerance, (row, wanted[row[:key]])
            else:
                assert left == right, (row, wanted[row[:key]])
    return len(got)


def _diff(left, right) -> str:
    lc, rc = Counter(left), Counter(right)
    only_left = list((lc - rc).elements())[:5]
    only_right = list((rc - lc).elements())[:5]
    return f"{len(left)} vs {len(right)} rows; spark only {only_left}; duckdb only {only_right}"
