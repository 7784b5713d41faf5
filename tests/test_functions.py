"""Column expressions on small hand-written values, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weatherloom.functions import (
    add_top_level_member,
    calendar_columns,
    format_iso_local,
    parse_iso_local,
    reading_key,
    redact_access_key,
    round_half_away,
    starts_as_object,
    strict_json_ok,
    time_key,
    to_double,
    to_int,
    top_level_keys,
)


def _one(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


STRICT_CASES = [
    ('{"a":1}', True),
    ('  {"a":1}\n', True),
    ('{"a":1,"a":2}', True),
    ("[1]", True),
    ('"ok"', True),
    ("null", True),
    ("42", True),
    ('{"a":1} x', False),
    ('{"a":1}{"b":2}', False),
    ('{"a":1}, 2', False),
    ("1],[2", False),
    ("{'a':1}", False),
    ("{a:1}", False),
    ('{"a":NaN}', False),
    ('{"a":01}', False),
    ('{"a":1,}', False),
    ('{"a":"x\ty"}', False),
    ('{"req', False),
    ("<html><body>502</body></html>", False),
    ("", False),
    (None, False),
]


def test_strict_json_validity(spark):
    got = _one(spark, [t for t, _ in STRICT_CASES], "t string", strict_json_ok(F.col("t")))
    assert got == [ok for _, ok in STRICT_CASES]


def test_object_detection(spark):
    got = _one(spark, ['{"a":1}', " \n{}", "[1]", '"x"'], "t string", starts_as_object(F.col("t")))
    assert got == [True, True, False, False]


@pytest.mark.parametrize(
    "text,as_double,as_int",
    [
        ("11.25", 11.25, None),
        ("-2", -2.0, -2),
        ("+5", 5.0, 5),
        ("3.7", 3.7, None),
        ("1013.5", 1013.5, None),
        ("1e2", 100.0, None),
        (".5", 0.5, None),
        ("", None, None),
        ("n/a", None, None),
        ("61%", None, None),
        (" 12", None, None),
        ("NaN", None, None),
        ("99999999999", 99999999999.0, None),
        (None, None, None),
    ],
)
def test_strict_number_text(spark, text, as_double, as_int):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(to_double(F.col("t")).alias("d"), to_int(F.col("t")).alias("i")).first()
    assert row["d"] == as_double
    assert row["i"] == as_int


def test_strict_conversion_raises(spark):
    df = spark.createDataFrame([("3.7",)], "t string")
    with pytest.raises(Exception):
        df.select(to_int(F.col("t"), strict=True)).collect()


KEY_CASES = [
    (dt.datetime(2024, 1, 7, 9, 0, 0), "6b42ee0f903f9f4b3ec6e9c1bd698d43", "cca0a7546fb1a8711f81004ff847bbf5"),
    (dt.datetime(2024, 1, 7, 9, 0, 0, 120000), "0ae379d1374e38f7caf63dc87b93b95d", "e39b23f1ad40014e1b9f69b426892f16"),
    (dt.datetime(2024, 1, 7, 9, 0, 0, 1), "0297c9c4b057eef48a8e0767e9404828", "5cfdee38fdbaddfadea39ce225aee36f"),
]


@pytest.mark.parametrize("ts,time_id,weather_id", KEY_CASES)
def test_surrogate_keys(spark, ts, time_id, weather_id):
    df = spark.createDataFrame([(1, ts)], "id bigint, ts timestamp_ntz")
    row = df.select(time_key(F.col("ts")).alias("t"), reading_key(F.col("id"), F.col("ts")).alias("w")).first()
    assert (row["t"], row["w"]) == (time_id, weather_id)


def test_null_timestamp_has_null_key(spark):
    df = spark.createDataFrame([(1, None)], "id bigint, ts timestamp_ntz")
    assert df.select(time_key(F.col("ts"))).first()[0] is None


def test_calendar_attributes_of_a_sunday(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 9, 0),), (None,)], "ts timestamp_ntz")
    rows = df.select(*calendar_columns(F.col("ts"))).collect()
    sunday, missing = rows
    assert (sunday["hour"], sunday["day"], sunday["month"], sunday["year"]) == (9, 7, 1, 2024)
    assert sunday["day_of_week"] == 0 and sunday["is_weekend"] is True
    assert sunday["month_name"] == "January  " and sunday["day_name"] == "Sunday   "
    assert missing["is_weekend"] is False and missing["hour"] is None


def test_rounding_is_decimal_half_away_from_zero(spark):
    got = _one(spark, [10.625, -0.125, 1.005, 2.675, None], "x double", round_half_away(F.col("x"), 2))
    assert got == [10.63, -0.13, 1.01, 2.68, None]


def test_access_key_redaction(spark):
    # Made-up keys for the test.
    texts = [
        "401 Client Error for url: http://x/current?access_key=ak_123&query=Oslo",
        "ReadTimeout (url: http://x/current?query=Oslo&access_key=ak_456)",
        "access_key=ak_789 trailing",
        None,
    ]
    got = _one(spark, texts, "t string", redact_access_key(F.col("t")))
    assert got[0] == "401 Client Error for url: http://x/current?access_key=REDACTED&query=Oslo"
    assert got[1] == "ReadTimeout (url: http://x/current?query=Oslo&access_key=REDACTED)"
    assert got[2] == "access_key=REDACTED trailing"
    assert got[3] is None


def test_iso_text_both_ways(spark):
    stamps = [dt.datetime(2024, 1, 7, 9, 0), dt.datetime(2024, 1, 7, 9, 0, 0, 120000)]
    assert _one(spark, stamps, "ts timestamp_ntz", format_iso_local(F.col("ts"))) == [
        "2024-01-07T09:00:00",
        "2024-01-07T09:00:00.120000",
    ]
    texts = ["2024-01-07T09:00:00.12", "2024-01-07T09:00:00", "2024-01-07 09:00:00", "2024-13-01T00:00:00", "soon", None]
    assert _one(spark, texts, "t string", parse_iso_local(F.col("t"))) == [
        dt.datetime(2024, 1, 7, 9, 0, 0, 120000),
        dt.datetime(2024, 1, 7, 9, 0),
        None,
        None,
        None,
        None,
    ]


def test_member_is_appended_verbatim(spark):
    bodies = ['{"a": 1.50, "a": "x"} ', "{}", '{ "b" : [1] }']
    got = _one(spark, bodies, "t string", add_top_level_member(F.col("t"), "_metadata", F.lit('{"k":1}')))
    assert got == ['{"a": 1.50, "a": "x","_metadata":{"k":1}}', '{"_metadata":{"k":1}}', '{ "b" : [1] ,"_metadata":{"k":1}}']
    keys = _one(spark, got, "t string", top_level_keys(F.col("t")))
    assert keys == [["_metadata", "a"], ["_metadata"], ["_metadata", "b"]]


def test_instant_without_value_is_the_session_clock(spark):
    from weatherloom.functions.timefmt import instant

    now = spark.range(1).select(instant(None).alias("t"), instant("2024-03-31 00:00:00").alias("fixed")).first()
    utc_now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert abs((now["t"] - utc_now).total_seconds()) < 600
    assert now["fixed"] == dt.datetime(2024, 3, 31)


def test_published_tables_read_by_name(spark, tmp_path):
    import uuid

    from weatherloom.plans.warehouse import publish, published_location
    from weatherloom.sources.tables import read_named

    path = str(tmp_path / "v1" / "dim")
    spark.createDataFrame([(1, "Oslo")], "city_id bigint, city_name string").write.parquet(path)
    database = f"db_{uuid.uuid4().hex[:8]}"
    publish(spark, database, {"dim": path}, str(tmp_path / f"{database}.db"))
    assert [tuple(r) for r in read_named(spark, database, "dim").collect()] == [(1, "Oslo")]
    assert published_location(spark, database, "dim").endswith("v1/dim")
