"""Marts without dirty rows, marts grown week by week, and readings traced through every table."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import Counter, defaultdict

import batch_fixture as fx
import pytest
from compare import data_root
from pyspark.sql import functions as F

from weatherloom.operators.quality import run_checks
from weatherloom.operators.tracing import trace_readings
from weatherloom.plans import cleaning, incremental, models
from weatherloom.sources.tables import ENVELOPE_FILES_SCHEMA, RAW_SCHEMA, read_table

MARTS = ["dim_cities", "dim_time", "fact_weather"]


def _expected_aside(relations, rules, keys):
    """Brute force over collected rows: {(model, key): broken rule ids} and the rows that stay."""
    aside, clean = {}, {}
    for model, build in relations.items():
        rows = sorted(build(clean), key=lambda row: tuple(str(row[k]).zfill(30) for k in keys[model]))
        mine = [r for r in rules if r["model"] == model and r["enabled"]]
        broken = defaultdict(set)
        for n, row in enumerate(rows):
            for rule in mine:
                value = row[rule["column_name"]]
                if rule["rule"] == "not_null" and value is None:
                    broken[n].add(rule["rule_id"])
                if rule["rule"] == "relationships" and value is not None:
                    if value not in {parent[rule["ref_column"]] for parent in clean[rule["ref_model"]]}:
                        broken[n].add(rule["rule_id"])
        complete = [n for n in range(len(rows)) if n not in broken]
        for rule in mine:
            seen = set()
            for n in complete if rule["rule"] == "unique" else ():
                value = rows[n][rule["column_name"]]
                if value is not None and value in seen:
                    broken[n].add(rule["rule_id"])
                seen.add(value)
        clean[model] = [row for n, row in enumerate(rows) if n not in broken]
        for n, ids in broken.items():
            name = "/".join(str(rows[n][k]) for k in cleaning.NAMED_BY[model])
            aside[model, name] = sorted(ids)
    return aside, clean


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dirty_rows_are_set_aside_and_the_rest_is_published(spark, tmp_path, scale):
    raw, seed, rules = (read_table(spark, data_root(scale), name) for name in ("weather_raw", "city_seed", "quality_rules"))
    database = f"cleaned_{uuid.uuid4().hex[:8]}"
    got = cleaning.publish_clean_marts(spark, raw, seed, rules, str(tmp_path / "wh"), database).collect()

    def again(rows, schema):
        return spark.createDataFrame([tuple(row) for row in rows], schema)

    stg, cities = models.stg_weather(raw), models.dim_cities(seed, models.stg_weather(raw))
    relations = {
        "stg_weather": lambda clean: stg.collect(),
        "dim_cities": lambda clean: models.dim_cities(seed, again(clean["stg_weather"], stg.schema)).collect(),
        "dim_time": lambda clean: models.dim_time(again(clean["stg_weather"], stg.schema)).collect(),
        "fact_weather": lambda clean: models.fact_weather(
            again(clean["stg_weather"], stg.schema), again(clean["dim_cities"], cities.schema)
        ).collect(),
    }
    expected, clean = _expected_aside(relations, rules.collect(), cleaning.KEYS)
    assert {(r["model"], r["row_key"]): r["broken_rules"] for r in got} == expected
    assert len(got) == len(expected) > 0
    published = {name: spark.table(f"{database}.{name}") for name in MARTS}
    assert {name: table.count() for name, table in published.items()} == {name: len(clean[name]) for name in MARTS}
    of_marts = rules.where(F.col("model").isin(MARTS))
    assert run_checks(published, of_marts).where("not passed").isEmpty()


def test_disabled_rules_set_nothing_aside_and_equal_keys_leave_one_row(spark, tmp_path):
    raw = spark.createDataFrame([(1, "London", '{"current":{"temperature":1}}', None, dt.datetime(2024, 1, 1), None, None)] * 3, RAW_SCHEMA)
    for enabled, left in ((False, 3), (True, 1)):
        rules = fx.rules(spark).where("rule_id = 1").withColumn("enabled", F.lit(enabled))
        database = f"cleaned_{uuid.uuid4().hex[:8]}"
        aside = cleaning.publish_clean_marts(spark, raw, fx.seed(spark), rules, str(tmp_path / database), database)
        assert aside.count() == 3 - left
        assert spark.table(f"{database}.fact_weather").count() == left


def test_marts_grown_by_week_equal_a_rebuild(spark, tmp_path):
    root = data_root("odd")
    raw, seed = read_table(spark, root, "weather_raw"), read_table(spark, root, "city_seed")
    got = incremental.update_by_week(spark, raw, seed, str(tmp_path / "marts")).collect()
    arrived = [(row["ingestion_timestamp"], row) for row in raw.collect()]
    weeks = {at and at.date() - dt.timedelta(days=at.weekday()) for at, _ in arrived}
    assert {(r["week"], r["model"]) for r in got} == {(week, name) for week in weeks for name in MARTS}
    marts = incremental.IncrementalMarts(spark, str(tmp_path / "marts"), seed)
    stg = models.stg_weather(raw)
    whole = {"dim_cities": models.dim_cities(seed, stg), "dim_time": models.dim_time(stg), "fact_weather": models.fact_weather(stg, seed)}
    for name, rebuilt in whole.items():
        assert Counter(map(tuple, marts.read(name).collect())) == Counter(map(tuple, rebuilt.collect()))
        steps = [r for r in got if r["model"] == name]
        assert [r["total_rows"] for r in steps] == [sum(s["new_rows"] for s in steps[: n + 1]) for n in range(len(steps))]
    totals = {name: rebuilt.count() for name, rebuilt in whole.items()}
    week = max(week for week in weeks if week)
    of_week = raw.where(F.date_trunc("week", "ingestion_timestamp") == F.lit(str(week)).cast("timestamp"))
    assert marts.apply(of_week, str(week)) == totals
    assert marts.apply(raw.where("ingestion_timestamp IS NULL"), None) == totals


def test_readings_are_traced_through_every_table(spark):
    """Invented lines and raw rows beside the hand-made fetch log."""
    nine = dt.datetime(2024, 1, 7, 9)

    def line(city, at, temperature):
        meta = {"city_name": city, "api_call_timestamp": at}
        return json.dumps({"current": {"temperature": temperature}, "_metadata": meta})

    lines = [line("London", "2024-01-07T09:00:00", 10), line("Oslo", "2024-01-07T09:00:00", None), line(None, "2024-01-07T09:00:00", 1), "{bad"]
    envelopes = spark.createDataFrame([("f", n, text, nine) for n, text in enumerate(lines)], ENVELOPE_FILES_SCHEMA)
    document = '{"current":{"temperature":10}}'
    raw = [(1, "London", document, None, nine, None, None), (2, "London", document, None, nine, None, None),
           (3, "Paris", None, None, nine, None, None), (4, None, document, None, nine, None, None)]
    log = fx.responses(spark)
    seed = fx.seed(spark).union(fx.seed(spark).where("city_name = 'London'"))
    traced = trace_readings(log.union(log), envelopes, spark.createDataFrame(raw, RAW_SCHEMA), seed)
    got = {(r["city_name"], r["api_call_timestamp"]): tuple(r)[2:] for r in traced.collect()}
    assert got["London", nine] == (2, 1, 2, 4, 2, "reported")
    assert got["Oslo", nine] == (0, 1, 0, 0, 1, "not stored")
    assert got["Paris", nine] == (0, 0, 1, 0, 1, "unseeded")
    assert got["Mumbai", dt.datetime(2024, 1, 7, 11)] == (1, 0, 0, 0, 1, "not stored")
    assert len(got) == 9
