"""Jobs without a SQL statement, checked against plain-Python brute force
over the same stored rows."""

from __future__ import annotations

import json
import unicodedata
from collections import Counter

import pytest
from compare import data_root

from weatherloom import jobs
from weatherloom.sources.tables import read_table


def _strict_loads(text: str):
    """Python's JSON parser with the non-standard constants refused."""

    def refuse(name):
        raise ValueError(name)

    return json.loads(text, parse_constant=refuse)


def _python_outcome(status, body):
    if status is None:
        return "transport_error"
    if status >= 400:
        return "http_error"
    if body is None:
        return "malformed"
    try:
        doc = _strict_loads(body)
    except ValueError:
        return "malformed"
    if not isinstance(doc, dict):
        return "not_object"
    return "api_error" if "error" in doc else "accepted"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_classification_agrees_with_a_strict_parser(spark, scale):
    root = data_root(scale)
    log = read_table(spark, root, "weather_responses").collect()
    expected = {r["response_id"]: _python_outcome(r["status_code"], r["body"]) for r in log}
    got = {r["response_id"]: r["outcome"] for r in jobs.classify_responses(spark, root).collect()}
    assert got == expected


def test_stamped_envelopes_keep_every_member(spark):
    root = data_root("sf0.01")
    bodies = {r["response_id"]: r for r in read_table(spark, root, "weather_responses").collect()}
    stamped = jobs.stamp_accepted_responses(spark, root).collect()
    assert stamped
    for row in stamped:
        source = bodies[row["response_id"]]
        doc = json.loads(row["envelope"])
        body = json.loads(source["body"])
        assert set(doc) == set(body) | {"_metadata"}
        assert {k: v for k, v in doc.items() if k != "_metadata"} == body
        fetched = source["fetched_at"]
        text = fetched.strftime("%Y-%m-%dT%H:%M:%S") + (f".{fetched.microsecond:06d}" if fetched.microsecond else "")
        assert doc["_metadata"] == {
            "city_name": source["requested_city"],
            "api_call_timestamp": text,
            "ingestion_timestamp": text,
            "status_code": source["status_code"],
        }


def test_round_trip_reads_back_every_document(spark):
    root = data_root("sf0.01")
    stamped = jobs.stamp_accepted_responses(spark, root).collect()
    back = jobs.envelope_roundtrip(spark, root).collect()
    assert len(back) == len(stamped)

    def temperature_text(doc):
        current = doc.get("current")
        value = current.get("temperature") if isinstance(current, dict) else None
        return None if value is None else value if isinstance(value, str) else json.dumps(value)

    expected = Counter()
    for row in stamped:
        doc = json.loads(row["envelope"])
        expected[(row["city_name"], row["api_call_timestamp"], row["status_code"], tuple(sorted(doc)), temperature_text(doc))] += 1
    got = Counter((r["city_name"], r["api_call_timestamp"], r["status_code"], tuple(r["top_keys"]), r["temperature_text"]) for r in back)
    assert got == expected


def test_key_inventory(spark):
    root = data_root("odd")
    counts, documents = Counter(), 0
    for r in read_table(spark, root, "weather_raw").select("api_response").collect():
        try:
            doc = _strict_loads(r["api_response"]) if r["api_response"] is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            continue
        documents += 1
        paths = set(doc)
        paths |= {f"{k}.{k2}" for k, v in doc.items() if isinstance(v, dict) for k2 in v}
        counts.update(paths)
    got = {r["path"]: (r["documents"], r["share"]) for r in jobs.payload_key_inventory(spark, root).collect()}
    assert {p: n for p, (n, _) in got.items()} == dict(counts)
    assert all(abs(share - counts[p] / documents) < 1e-12 for p, (_, share) in got.items())


def _loose(name: str) -> str:
    return unicodedata.normalize("NFC", name).strip().casefold()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unseeded_names_and_their_loose_match(spark, scale):
    root = data_root(scale)
    seed_names = {r["city_name"] for r in read_table(spark, root, "city_seed").collect()}
    readings = Counter(r["city_name"] for r in read_table(spark, root, "weather_raw").collect() if r["city_name"] is not None)
    expected = {}
    for name, n in readings.items():
        if name in seed_names:
            continue
        matches = sorted(s for s in seed_names if _loose(s) == _loose(name))
        expected[name] = (n, matches[0] if matches else None)
    got = {r["city_name"]: (r["readings"], r["seed_match"]) for r in jobs.unseeded_city_readings(spark, root).collect()}
    assert got == expected
    assert any(match is not None for _, match in got.values())
