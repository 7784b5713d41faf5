"""Readings against their own past: scores, stale periods, the dashboard and attribution."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from compare import assert_close, data_root
from pyspark.sql import functions as F

from weatherloom import jobs
from weatherloom.operators.anomalies import temperature_anomaly_scores
from weatherloom.operators.attribution import attribute_repeated_cities
from weatherloom.operators.quality import stale_periods
from weatherloom.plans import history_sql
from weatherloom.plans.dashboard import city_dashboard
from weatherloom.sources.tables import SEED_SCHEMA

STAGED = "id LONG, city_name STRING, api_call_timestamp TIMESTAMP_NTZ, temperature DOUBLE"
START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scores_and_attribution_match_reference_sql(spark, scale):
    root = data_root(scale)
    assert_close(jobs.temperature_anomaly_scores(spark, root), history_sql.TEMPERATURE_ANOMALY_SCORES_SQL, root)
    # The statement uses the cosine formula, which is exact to a few metres only.
    assert_close(jobs.attribute_repeated_cities(spark, root), history_sql.ATTRIBUTE_REPEATED_CITIES_SQL, root, tolerance=0.01)


def _expected_scores(rows, hours):
    for rid, city, at, temp in rows:
        past = [t for _, c, a, t in rows if c == city and dt.timedelta(0) < at - a <= dt.timedelta(hours=hours)]
        mean = statistics.fmean(past) if past else None
        spread = statistics.stdev(past) if len(past) > 1 else None
        if past and min(past) == max(past):
            spread = 0.0 if len(past) > 1 else None
        yield rid, (len(past), mean, spread, (temp - mean) / spread if spread else None)


def test_baseline_edges_to_the_microsecond(spark):
    """Random readings on few instants: hour borders, ties, and readings exactly as old as the frame."""
    dice = random.Random(5)
    offsets = [dt.timedelta(hours=h, microseconds=m) for h in range(0, 30) for m in (0, 1, 1_800_000_000, 3_599_999_999)]
    rows = [(n, dice.choice("AB"), START + dice.choice(offsets), dice.choice([0.1, 20.25, 20.5, 1e6])) for n in range(300)]
    got = temperature_anomaly_scores(spark.createDataFrame(rows, STAGED), hours=6).collect()
    expected = dict(_expected_scores(rows, 6))
    assert len(got) == len(rows)
    for row in got:
        for value, wanted in zip(tuple(row)[4:], expected[row["id"]], strict=True):
            assert value == (None if wanted is None else pytest.approx(wanted, rel=1e-9, abs=1e-9))


def test_equal_temperatures_have_no_deviation(spark):
    rows = [(n, "A", START + dt.timedelta(minutes=25 * n), 0.1) for n in range(50)] + [(99, None, START, 1.0), (98, "A", None, 1.0)]
    got = {r["id"]: r for r in temperature_anomaly_scores(spark.createDataFrame(rows, STAGED)).collect()}
    assert len(got) == 50 and got[0]["baseline_readings"] == 0 and got[0]["baseline_mean"] is None
    assert got[1]["baseline_stddev"] is None
    assert all(got[n]["baseline_stddev"] == 0 and got[n]["baseline_mean"] == 0.1 and got[n]["score"] is None for n in range(2, 50))


def test_a_city_with_most_readings_is_scored_in_many_tasks(spark):
    """No task of the last stage gets more than a few hours of the busy city."""
    busy = spark.range(40_000).select(
        "id",
        F.lit("Busy").alias("city_name"),
        (F.lit(START).cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("id"))).alias("api_call_timestamp"),
        (F.col("id") % 17).cast("double").alias("temperature"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        scored = temperature_anomaly_scores(busy).withColumn("task", F.spark_partition_id())
        shares = [r["count"] for r in scored.groupBy("task").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(shares) == 40_000 and max(shares) < 40_000 / 4


def test_stale_periods_of_one_city(spark):
    hours = [0, 1.9, 3.9, 6.5, 6.5, 9]
    rows = [(n, "A", START + dt.timedelta(hours=h), None) for n, h in enumerate(hours)]
    df = spark.createDataFrame([*rows, (9, "Unlisted", START, None)], STAGED)
    seed = spark.createDataFrame([("A",), ("A",), ("Silent",)], "city_name STRING")

    def periods(as_of):
        found = stale_periods(seed, df, "city_name", "api_call_timestamp", as_of).orderBy("last_run").collect()
        return [((r["last_run"] - START).total_seconds() / 3600, round(r["stale_hours"], 6), r["ended"]) for r in found]

    # A gap of exactly two hours is no period: the next reading ends it as it begins.
    assert periods("2024-01-01 12:00:00") == [(3.9, 0.6, True), (6.5, 0.5, True), (9.0, 1.0, False)]
    assert periods("2024-01-01 11:00:00") == [(3.9, 0.6, True), (6.5, 0.5, True)]
    assert periods("2024-01-01 09:00:00") == [(3.9, 0.6, True), (6.5, 0.5, True)]
    assert periods("2023-12-31 00:00:00") == []


def test_dashboard_looks_back_past_readings_without_a_temperature(spark):
    def at(hours):
        return START + dt.timedelta(hours=hours)

    rows = [
        (1, "A", at(0), 5.0), (2, "A", at(0), 6.0), (3, "A", at(20), None), (4, "A", at(44), 9.0), (5, "A", at(44), 11.0),
        (6, "B", None, 3.0), (7, "C", at(60), 1.0),
    ]
    stg = spark.createDataFrame(rows, STAGED).withColumn("humidity", F.lit(50)).withColumn("weather_description", F.lit("Clear"))
    seed = spark.createDataFrame([(n, name, "X", None, None) for n, name in enumerate("ABCDA")], SEED_SCHEMA)
    got = {r["city_id"]: r for r in city_dashboard(stg, seed, "2024-01-02 21:00:00").collect()}
    assert set(got) == {0, 1, 2, 4}
    a, b, c = got[0], got[1], got[2]
    assert (a["temperature"], a["compared_at"], a["temp_change"]) == (11.0, START, 5.0)
    assert (a["avg_temp_24h"], a["readings_24h"], a["status"]) == (10.0, 2, "fresh")
    assert (b["observed_at"], b["readings_24h"], b["status"]) == (None, 0, "no data")
    assert (c["status"], c["compared_at"], c["temp_change"]) == ("fresh", None, None)


def test_nearest_of_several_listed_cities(spark):
    seed = spark.createDataFrame(
        [(1, "Twin", "X", 10.0, 179.0), (2, "Twin", "X", 10.0, -179.0), (3, "Twin", "X", None, 0.0), (4, "Only", "X", None, None)],
        SEED_SCHEMA,
    )
    rows = [
        (1, "Twin", 10.0, 180.0), (2, "Twin", 10.0, -178.0), (3, "Twin", 10.0, 178.5), (4, "Twin", None, 5.0),
        (5, "Twin", 91.0, 5.0), (6, "Only", 1.0, 1.0), (7, "twin", 10.0, 180.0), (8, None, 1.0, 1.0),
    ]
    stg = spark.createDataFrame(rows, "id LONG, city_name STRING, latitude DOUBLE, longitude DOUBLE")
    got = {r["id"]: (r["city_id"], r["distance_km"] is not None) for r in attribute_repeated_cities(stg, seed).collect()}
    # Reading 1 lies midway between both twins, across the date line: the smaller id wins.
    assert got == {1: (1, True), 2: (2, True), 3: (1, True), 4: (None, False), 5: (None, False), 6: (4, False)}
