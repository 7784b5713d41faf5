"""One key holding a third of the rows: the keyed steps stay exact and run as
partial aggregates, with no per-key window or sort of the whole group."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from weatherloom.operators import audits

ROWS = 150_000


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _raw_with_hot_key(spark):
    n = F.col("id")
    hot = n % 3 == 0
    return spark.range(1, ROWS + 1).select(
        "id",
        F.when(hot, F.lit("Hot City")).otherwise(F.concat(F.lit("city-"), (n % 997).cast("string"))).alias("city_name"),
        F.lit(None).cast("string").alias("api_response"),
        F.lit(None).cast("timestamp_ntz").alias("ingestion_timestamp"),
        F.when(hot, F.lit("2024-01-07 09:00:00").cast("timestamp_ntz"))
        .otherwise(F.lit("2024-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=n))
        .alias("api_call_timestamp"),
        F.lit("weatherstack").alias("source"),
        F.lit(None).cast("date").alias("fetch_date"),
    )


def test_duplicate_audit_and_repair_on_a_hot_key(spark):
    raw = _raw_with_hot_key(spark)
    dups = audits.duplicate_keys(raw).collect()
    assert len(dups) == 1 and dups[0]["n_rows"] == ROWS // 3 and dups[0]["keep_id"] == 3
    assert dups[0]["ids"][:3] == [3, 6, 9]
    repaired = audits.first_written(raw)
    assert repaired.count() == ROWS - ROWS // 3 + 1
    assert "Window" not in _plan(repaired)
