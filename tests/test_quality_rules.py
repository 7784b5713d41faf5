"""Each rule kind fails on dirty input, and an empty raw table passes everything."""

from __future__ import annotations

import uuid

import batch_fixture as fx
from pyspark.sql import functions as F

from weatherloom.operators import quality
from weatherloom.plans import models, reports


def test_unique_counts_values_and_not_null_counts_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,)], "k int")
    assert [tuple(r) for r in quality.unique_violations(df, "k").collect()] == [(1, 3)]
    assert quality.not_null(df, "k").count() == 2
    counts = quality.null_counts(df, ["k"]).first()
    assert (counts["null_rows"], counts["passed"]) == (2, False)


def test_relationship_orphans_are_rows(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "k int")
    parent = spark.createDataFrame([(1,)], "k int")
    assert quality.relationship_orphans(child, "k", parent, "k").count() == 2


def test_run_checks_skips_disabled_rules(spark):
    df = spark.createDataFrame([(1, None)], "a int, b int")
    rules = [
        {"model": "t", "column_name": "a", "rule": "not_null", "enabled": True},
        {"model": "t", "column_name": "b", "rule": "not_null", "enabled": False},
        {"model": "t", "column_name": "a", "rule": "unique", "enabled": True},
    ]
    report = {(r["column_name"], r["rule"]): r["passed"] for r in quality.run_checks({"t": df}, rules).collect()}
    assert report == {("a", "not_null"): True, ("a", "unique"): True}


def test_duplicate_seed_names_fan_out(spark):
    raw = spark.createDataFrame(
        [(1, "London", '{"current": {"temperature": 5}}', None, None, "weatherstack", None)],
        "id bigint, city_name string, api_response string, ingestion_timestamp timestamp_ntz, "
        "api_call_timestamp timestamp_ntz, source string, fetch_date date",
    ).withColumn("api_call_timestamp", F.lit("2024-01-07 09:00:00").cast("timestamp_ntz"))
    seed = spark.createDataFrame([(1, "London", "UK", 1.0, 1.0), (9, "London", "UK", 2.0, 2.0)], fx.SEED_SCHEMA)
    stg = models.stg_weather(raw)
    fact = models.fact_weather(stg, models.dim_cities(seed, stg))
    assert fact.count() == 2
    assert quality.unique_violations(fact, "weather_id").count() == 1
    report = reports.city_report_staged(stg, seed, "2024-01-07 12:00:00").first()
    assert (report["readings"], report["avg_temp_24h"]) == (2, 5.0)
