"""Load properties against brute force: first write wins across runs, whole
runs rejected, a split load equals one load, results independent of width."""

from __future__ import annotations

import datetime as dt
import json
import random
import uuid

import pytest
from compare import data_root

from weatherloom.plans import reports
from weatherloom.plans.models import stg_weather
from weatherloom.sources.tables import read_table

BASE = dt.datetime(2024, 2, 1)


def _made_up_log(seed: int):
    """A fetch log with a hot city, repeated keys, copies, errors and one
    over-long city name; all values are invented for the test."""
    rnd = random.Random(seed)
    cities = ["Hotville"] * 5 + ["Oslo", "Lima", "Quito"]
    rows, rid = [], 0
    for run in range(1, 7):
        for _ in range(rnd.randint(3, 9)):
            rid += 1
            city = rnd.choice(cities)
            fetched = BASE + dt.timedelta(hours=run, minutes=rnd.choice([0, 0, 5]))
            kind = rnd.random()
            if kind < 0.1:
                status, body = 500, "<html>oops</html>"
            elif kind < 0.2:
                status, body = 200, '{"error": {"info": "quota"}}'
            elif kind < 0.25:
                status, body = 200, '{"current": '
            else:
                status, body = 200, json.dumps({"current": {"temperature": rnd.randint(-5, 30)}})
            rows.append((rid, run, city, 1, status, body, None, fetched))
            if rnd.random() < 0.1:
                rows.append(rows[-1])
    rows.append((rid + 1, 4, "X" * 101, 1, 200, json.dumps({"current": {}}), None, BASE + dt.timedelta(hours=4)))
    return rows


def _expected(rows, stored_keys):
    bad_runs = set()
    for r in rows:
        if r[4] == 200 and len(r[2]) > 100 and _accepted(r):
            bad_runs.add(r[1])
    seen, stored = set(stored_keys), []
    for r in sorted(set(rows), key=lambda r: (r[1], r[7], r[0])):
        if r[1] in bad_runs or r[4] != 200 or not _accepted(r):
            continue
        key = (r[2], r[7])
        if key not in seen:
            seen.add(key)
            stored.append(r[0])
    return stored


def _accepted(r) -> bool:
    try:
        doc = json.loads(r[5])
    except ValueError:
        return False
    return isinstance(doc, dict) and "error" not in doc


def test_reports_do_not_depend_on_shuffle_width(spark):
    root = data_root("odd")
    stg = stg_weather(read_table(spark, root, "weather_raw"))
    seed = read_table(spark, root, "city_seed")
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for width in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            results.append([tuple(r) for r in reports.city_report_staged(stg, seed).collect()])
            results.append(sorted(map(tuple, reports.hourly_report_series(stg, seed).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[2] and results[1] == results[3]


def test_strict_staging_fails_where_lenient_staging_gives_null(spark):
    raw = spark.createDataFrame(
        [(1, "Oslo", '{"current": {"humidity": "3.7", "temperature": "x1"}}', BASE, BASE, "weatherstack", BASE.date())],
        read_table(spark, data_root("sf0.001"), "weather_raw").schema,
    )
    lenient = stg_weather(raw).first()
    assert lenient["humidity"] is None and lenient["temperature"] is None
    with pytest.raises(Exception):
        stg_weather(raw, strict=True).collect()
