"""Staging and the star schema: stg_weather, dim_cities, dim_time, fact_weather.

All four are lazy DataFrame functions; materialising them is the caller's
choice (``plans.warehouse`` writes them as whole-table rebuilds).

Scale notes
-----------
* Staging is a shuffle-free projection.  The document is parsed once with a
  string-leaf schema holding only the fifteen fields, so column pruning keeps
  the scan to the columns a consumer needs and a filter on a raw column runs
  before any parsing.
* ``dim_cities`` semi-joins the seed to the *distinct* observed names; the
  distinct is a partial (map-side) aggregate, so a city holding a large share
  of the readings reaches the shuffle as one row per map task.
* ``fact_weather`` never joins ``dim_time``: when both come from the same
  staging snapshot, the join on the timestamp keeps exactly the rows with a
  non-null timestamp and its key is a function of that timestamp, so
  ``time_id`` is computed in place (tests check the equivalence).
* The seed join runs on exact names; the planner broadcasts the seed side
  only while its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``
  and falls back to a shuffle join, with adaptive skew splitting, beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.functions.calendar import calendar_columns
from weatherloom.functions.casts import PATTERNS, to_number
from weatherloom.functions.documents import first_element, leaf, parse_text_leaves, text_leaf_schema
from weatherloom.functions.keys import reading_key, time_key

# Document fields of staging: (column, JSON path, type).  Values are read as
# text and typed afterwards.
STAGING_FIELDS = [
    ("temperature", "current.temperature", "double"),
    ("feels_like", "current.feelslike", "double"),
    ("humidity", "current.humidity", "int"),
    ("pressure", "current.pressure", "int"),
    ("wind_speed", "current.wind_speed", "double"),
    ("wind_direction", "current.wind_dir", "string"),
    ("precipitation", "current.precip", "double"),
    ("cloud_cover", "current.cloudcover", "int"),
    ("uv_index", "current.uv_index", "int"),
    ("visibility", "current.visibility", "int"),
    ("weather_description", "current.weather_descriptions", "first"),
    ("country", "location.country", "string"),
    ("region", "location.region", "string"),
    ("latitude", "location.lat", "double"),
    ("longitude", "location.lon", "double"),
]
STAGING_COLUMNS = ["id", "city_name", "api_call_timestamp", "ingestion_timestamp"] + [
    name for name, _, _ in STAGING_FIELDS
]
NUMERIC_FIELDS = [(name, path, kind) for name, path, kind in STAGING_FIELDS if kind in ("double", "int")]

STAGING_DOC_SCHEMA = text_leaf_schema(
    [path for _, path, kind in STAGING_FIELDS if kind != "first"],
    arrays=[path for _, path, kind in STAGING_FIELDS if kind == "first"],
)

FACT_MEASURES = [
    "temperature",
    "feels_like",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_direction",
    "precipitation",
    "cloud_cover",
    "uv_index",
    "visibility",
    "weather_description",
]
FACT_COLUMNS = ["weather_id", "city_id", "time_id"] + FACT_MEASURES + ["ingestion_timestamp"]
DIM_TIME_COLUMNS = [
    "time_id",
    "timestamp",
    "hour",
    "day",
    "month",
    "year",
    "day_of_week",
    "is_weekend",
    "month_name",
    "day_name",
]
DIM_CITIES_COLUMNS = ["city_id", "city_name", "country", "latitude", "longitude"]


def typed_field(parsed: Column, path: str, kind: str, strict: bool = False) -> Column:
    """One staging field from the parsed text-leaf struct."""
    value = leaf(parsed, path)
    if kind in ("double", "int"):
        return to_number(value, kind, strict)
    if kind == "first":
        return first_element(value)
    return value


def stg_weather(raw: DataFrame, strict: bool = False, doc_col: str = "api_response") -> DataFrame:
    """Typed staging: one row per raw row, fifteen document fields lifted out.

    No filtering and no deduplication.  A missing key, JSON null, a null
    document or an empty array give NULL; so does text that is not a decimal
    number (DOUBLE) or not an optional sign and digits (INT).  With
    ``strict=True`` such text raises instead.
    """
    parsed = parse_text_leaves(F.col(doc_col), STAGING_DOC_SCHEMA)
    return raw.select(
        "id",
        "city_name",
        F.col("api_call_timestamp").cast("timestamp_ntz").alias("api_call_timestamp"),
        F.col("ingestion_timestamp").cast("timestamp_ntz").alias("ingestion_timestamp"),
        *[typed_field(parsed, path, kind, strict).alias(name) for name, path, kind in STAGING_FIELDS],
    )


def staging_query(relation: str) -> str:
    """``stg_weather`` over a named relation as SQL text, for views.

    A view made from a DataFrame keeps the files it saw; one made from text
    looks its table up again in every query.
    """

    def field(name: str, path: str, kind: str) -> str:
        text = f"doc.{path}"
        if kind in PATTERNS:
            text = f"CASE WHEN {text} RLIKE r'{PATTERNS[kind]}' THEN try_cast({text} AS {kind}) END"
        elif kind == "first":
            text = f"get({text}, 0)"
        return f"{text} AS {name}"

    times = [f"CAST({name} AS TIMESTAMP_NTZ) AS {name}" for name in ("api_call_timestamp", "ingestion_timestamp")]
    columns = ["id", "city_name", *times, *(field(*entry) for entry in STAGING_FIELDS)]
    parsed = f"SELECT *, from_json(api_response, '{STAGING_DOC_SCHEMA.simpleString()}') AS doc FROM {relation}"
    return f"SELECT {', '.join(columns)} FROM ({parsed})"


def dim_cities(seed: DataFrame, stg: DataFrame) -> DataFrame:
    """Seed rows whose exact name was observed at least once in staging."""
    observed = stg.select("city_name").where(F.col("city_name").isNotNull()).distinct()
    return seed.join(observed, "city_name", "left_semi").select(*DIM_CITIES_COLUMNS)


def dim_time(stg: DataFrame) -> DataFrame:
    """One row per distinct fetch instant, with its MD5 key and calendar parts.

    A NULL instant forms one row whose columns are NULL except ``is_weekend``.
    """
    ts = F.col("timestamp")
    instants = stg.select(F.col("api_call_timestamp").alias("timestamp")).distinct()
    return instants.select(time_key(ts).alias("time_id"), ts, *calendar_columns(ts))


def seed_cities(seed: DataFrame) -> DataFrame:
    """The seed columns a fact needs, ready for an equi-join on city_name."""
    return seed.select("city_id", "city_name").where(F.col("city_name").isNotNull())


def fact_weather(stg: DataFrame, dim_cities_df: DataFrame) -> DataFrame:
    """One row per staged reading of a seeded city and each seed row carrying its name.

    ``dim_cities_df`` may be the dimension itself or the whole seed: a staged
    name that matches a seed row is observed by definition, so both give the
    same rows.
    """
    readings = stg.where(F.col("api_call_timestamp").isNotNull() & F.col("city_name").isNotNull())
    cities = dim_cities_df.select("city_id", "city_name")
    joined = readings.join(cities, "city_name", "inner")
    ts = F.col("api_call_timestamp")
    return joined.select(
        reading_key(F.col("id"), ts).alias("weather_id"),
        "city_id",
        time_key(ts).alias("time_id"),
        *FACT_MEASURES,
        "ingestion_timestamp",
    )


def fact_weather_by_join(stg: DataFrame, dim_cities_df: DataFrame, dim_time_df: DataFrame) -> DataFrame:
    """The fact built with both dimension joins, as the model is declared.

    Kept for checks and for marts whose time dimension comes from elsewhere;
    ``fact_weather`` gives the same rows without the timestamp join.
    """
    ts = F.col("api_call_timestamp")
    joined = stg.join(dim_cities_df.select("city_id", "city_name"), "city_name", "inner").join(
        dim_time_df.select("time_id", F.col("timestamp")), ts == F.col("timestamp"), "inner"
    )
    return joined.select(
        reading_key(F.col("id"), ts).alias("weather_id"),
        "city_id",
        "time_id",
        *FACT_MEASURES,
        "ingestion_timestamp",
    )
