"""A hand-made batch of fetch-log rows with one example of each rule.

All values are invented for the tests; the city list is a small seed of real
place names with their coordinates.
"""

from __future__ import annotations

import datetime as dt
import json

from weatherloom.sources.tables import RESPONSES_SCHEMA, RULES_SCHEMA, SEED_SCHEMA

__all__ = ["AS_OF", "BATCH", "RULES", "SEED_ROWS", "SEED_SCHEMA", "responses", "rules", "seed"]

SEED_ROWS = [
    (1, "London", "UK", 51.5074, -0.1278),
    (2, "New York", "USA", 40.7128, -74.0060),
    (3, "Tokyo", "Japan", 35.6762, 139.6503),
    (4, "Mumbai", "India", 19.0760, 72.8777),
    (5, "Sydney", "Australia", -33.8688, 151.2093),
]

AS_OF = "2024-01-07 12:00:00"

_MISSING = object()


def _doc(temperature, humidity, descriptions) -> str:
    current = {"humidity": humidity, "weather_descriptions": descriptions}
    if temperature is not _MISSING:
        current["temperature"] = temperature
    return json.dumps({"location": {"name": "somewhere", "country": "Elsewhere", "lat": "51.517", "lon": "-0.106"}, "current": current})


def _ts(*parts) -> dt.datetime:
    return dt.datetime(*parts)


# (response_id, city, fetched_at, body)
BATCH = [
    (1, "London", _ts(2024, 1, 7, 9, 0, 0), _doc(10, 80, ["Overcast", "Mist"])),
    (2, "London", _ts(2024, 1, 7, 10, 0, 0, 120000), _doc(11.25, "75", [])),
    (3, "London", _ts(2024, 1, 7, 9, 0, 0), _doc(99, 1, ["Dup"])),
    (4, "Tokyo", _ts(2024, 1, 7, 9, 0, 0), _doc("-2", 40, ["Clear"])),
    (5, "Tokyo", _ts(2024, 1, 6, 12, 0, 0), _doc(1, 45, ["Clear"])),
    (6, "Tokyo", _ts(2024, 1, 6, 11, 59, 59, 999999), _doc(50, 45, ["Clear"])),
    (7, "Mumbai", _ts(2024, 1, 7, 11, 0, 0), _doc(_MISSING, 60, ["Haze"])),
    (8, "Paris", _ts(2024, 1, 5, 8, 0, 0), _doc(7, 70, ["Rain"])),
    (9, "Sydney", _ts(2024, 1, 7, 11, 0, 0), '{"success":false,"error":{"info":"quota"}}'),
    (10, "New York", _ts(2024, 1, 7, 11, 0, 0), "{bad"),
    (11, "New York", _ts(2024, 1, 7, 11, 30, 0), '{"error":null}'),
]

RULES = [
    (1, "stg_weather", "id", "unique", None, None, True),
    (2, "stg_weather", "id", "not_null", None, None, True),
    (3, "stg_weather", "city_name", "not_null", None, None, True),
    (4, "stg_weather", "temperature", "not_null", None, None, True),
    (5, "stg_weather", "humidity", "not_null", None, None, True),
    (6, "stg_weather", "api_call_timestamp", "not_null", None, None, True),
    (7, "dim_cities", "city_id", "unique", None, None, True),
    (8, "dim_cities", "city_id", "not_null", None, None, True),
    (9, "dim_cities", "city_name", "not_null", None, None, True),
    (10, "dim_time", "time_id", "unique", None, None, True),
    (11, "dim_time", "time_id", "not_null", None, None, True),
    (12, "fact_weather", "weather_id", "unique", None, None, True),
    (13, "fact_weather", "weather_id", "not_null", None, None, True),
    (14, "fact_weather", "city_id", "not_null", None, None, True),
    (15, "fact_weather", "city_id", "relationships", "dim_cities", "city_id", True),
    (16, "fact_weather", "time_id", "not_null", None, None, True),
    (17, "fact_weather", "time_id", "relationships", "dim_time", "time_id", True),
    (18, "fact_weather", "temperature", "not_null", None, None, True),
    (19, "fact_weather", "humidity", "not_null", None, None, True),
    (20, "fact_weather", "pressure", "not_null", None, None, False),
]


def responses(spark):
    rows = [(rid, 1, city, 1, 200, body, None, ts) for rid, city, ts, body in BATCH]
    return spark.createDataFrame(rows, RESPONSES_SCHEMA)


def seed(spark):
    return spark.createDataFrame(SEED_ROWS, SEED_SCHEMA)


def rules(spark):
    return spark.createDataFrame(RULES, RULES_SCHEMA)
