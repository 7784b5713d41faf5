"""Audits of the raw table and the seed.

Each audit aggregates before it joins or collects: keys are counted with
partial (map-side) aggregates first, and only the keys that fail are carried
further, so a city or key holding a large share of the rows is reduced on the
map side instead of meeting in one task.
"""

from __future__ import annotations

from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherloom.functions.casts import convertible, to_double, to_int
from weatherloom.functions.documents import leaf, parse_text_leaves, strict_variant, text_leaf_schema
from weatherloom.functions.timefmt import instant, seconds_between
from weatherloom.plans.models import NUMERIC_FIELDS, STAGING_DOC_SCHEMA
from weatherloom.session import configure_session, register_checkpoints

KEY = ["city_name", "api_call_timestamp"]


def _keyed(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("city_name").isNotNull() & F.col("api_call_timestamp").isNotNull())


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Keys held by more than one row: n_rows, ids ascending, keep_id (smallest).

    Keys are counted first (a partial aggregate); ids are gathered only for
    the repeated keys.  The id list of a key is the output itself, so its
    length is that key's number of stored copies.
    """
    keyed = _keyed(raw)
    repeated = keyed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    ids = keyed.select(*KEY, "id").join(repeated.select(*KEY), KEY, "left_semi")
    gathered = ids.groupBy(*KEY).agg(F.sort_array(F.collect_list("id")).alias("ids"), F.min("id").alias("keep_id"))
    return repeated.join(gathered, KEY, "inner").select(*KEY, F.col("n_rows").cast("long"), "ids", "keep_id")


def first_written(raw: DataFrame) -> DataFrame:
    """The raw rows a first-write-wins landing key keeps.

    Rows with a NULL key part are all kept; per key, the smallest id.  Few
    keys repeat, so the losing ids are found and taken out, and the rows that
    stay are not matched with anything.
    """
    keyed = _keyed(raw).select(*KEY, "id")
    repeated = keyed.groupBy(*KEY).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    losers = keyed.join(repeated.where("first_id < last_id"), KEY).where("id > first_id").select("id")
    return raw.join(losers, "id", "left_anti").select(*raw.columns)


def late_arrivals(raw: DataFrame, min_delay_seconds: float = 3600.0) -> DataFrame:
    """Rows stored more than ``min_delay_seconds`` after their fetch time."""
    delay = seconds_between(F.col("api_call_timestamp"), F.col("ingestion_timestamp"))
    with_delay = raw.where(F.col("api_call_timestamp").isNotNull() & F.col("ingestion_timestamp").isNotNull()).select(
        "id", "city_name", "api_call_timestamp", "ingestion_timestamp", delay.alias("delay_seconds")
    )
    return with_delay.where(F.col("delay_seconds") > min_delay_seconds)


def payload_key_inventory(raw: DataFrame, doc_col: str = "api_response") -> DataFrame:
    """How many object documents hold each top-level and second-level key path.

    One pass: each strict JSON document becomes a map of its top-level
    members (a non-object document gives no map, a repeated key appears
    once), its key paths are built with higher-order functions and exploded
    together with one NULL marker per document, and a partial aggregate
    counts them.  The marker's count is the number of object documents, by
    which the stored counts are then divided.
    """
    register_checkpoints(configure_session(raw.sparkSession))
    members = F.try_variant_get(strict_variant(F.col(doc_col)), "$", "map<string,variant>")
    # A document that is not an object has no map; exploding NULL yields no rows.
    objects = raw.select(members.alias("m"))

    def child_paths(entry: Column) -> Column:
        child_keys = F.map_keys(F.try_variant_get(entry["value"], "$", "map<string,variant>"))
        return F.transform(
            F.coalesce(child_keys, F.array().cast("array<string>")),
            lambda key: F.concat(entry["key"], F.lit("."), key),
        )

    found = F.concat(F.map_keys("m"), F.flatten(F.transform(F.map_entries("m"), child_paths)))
    # A key with a dot in its name can spell a nested path; a document counts once per path.
    paths = F.concat(F.array_distinct(found), F.array(F.lit(None).cast("string")))
    counts = objects.select(F.explode(paths).alias("path")).groupBy("path").agg(F.count(F.lit(1)).alias("documents"))
    counts = counts.checkpoint()
    total = counts.where(F.col("path").isNull()).agg(F.max("documents")).first()[0]
    return counts.select(
        "path", F.col("documents").cast("long"), (F.col("documents") / F.lit(total)).alias("share")
    ).where(F.col("path").isNotNull())


def strict_cast_violations(raw: DataFrame, doc_col: str = "api_response") -> DataFrame:
    """(id, field, value_text) for each numeric staging field whose present text
    does not convert; missing keys and JSON nulls are not violations."""
    doc = parse_text_leaves(F.col(doc_col), STAGING_DOC_SCHEMA)
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                leaf(doc, path).alias("value_text"),
                F.coalesce(convertible(leaf(doc, path), kind), F.lit(False)).alias("ok"),
            )
            for name, path, kind in NUMERIC_FIELDS
        ]
    )
    exploded = raw.select("id", F.inline(cells))
    return exploded.where(F.col("value_text").isNotNull() & ~F.col("ok")).select("id", "field", "value_text")


EXTRA_FIELDS = [
    ("wind_degree", "current.wind_degree", "int"),
    ("is_day", "current.is_day", "string"),
    ("pm2_5", "current.air_quality.pm2_5", "double"),
    ("utc_offset", "location.utc_offset", "double"),
]
EXTRA_SCHEMA = text_leaf_schema([path for _, path, _ in EXTRA_FIELDS])


def extract_extra_fields(raw: DataFrame, doc_col: str = "api_response") -> DataFrame:
    """Fields staging ignores, reprocessed from stored documents (no refetch)."""
    doc = parse_text_leaves(F.col(doc_col), EXTRA_SCHEMA)

    def typed(path: str, kind: str) -> Column:
        text = leaf(doc, path)
        return to_int(text) if kind == "int" else to_double(text) if kind == "double" else text

    return raw.select("id", *[typed(path, kind).alias(name) for name, path, kind in EXTRA_FIELDS])


def poll_coverage(raw: DataFrame, start: str | datetime, end: str | datetime) -> DataFrame:
    """Per exact city name: clock hours of [start, end) with at least one reading
    and hours without, plus the first and last such hours."""
    lo, hi = instant(start), instant(end)
    ts = F.col("api_call_timestamp")
    in_span = raw.where(F.col("city_name").isNotNull() & (ts >= lo) & (ts < hi))
    hours = in_span.select("city_name", F.date_trunc("hour", ts).alias("hour")).distinct()
    total = F.timestamp_diff("HOUR", lo, hi)
    per_city = hours.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("hours_polled"), F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour")
    )
    return per_city.select(
        "city_name",
        F.col("hours_polled").cast("long"),
        (total - F.col("hours_polled")).cast("long").alias("hours_missing"),
        F.col("first_hour").cast("timestamp_ntz").alias("first_hour"),
        F.col("last_hour").cast("timestamp_ntz").alias("last_hour"),
    )


def loose_name(name: Column) -> Column:
    """The comparison form of a city name (Unicode NFC, trimmed, full case folding).

    Spark SQL has no Unicode normalisation, so this is an Arrow-batched
    Python function; callers apply it to distinct names only.  It is built as
    a closure so that it ships to the executors by value.
    """

    def normalise(names: pd.Series) -> pd.Series:
        import unicodedata

        return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().casefold())

    return F.pandas_udf(normalise, T.StringType())(name)


def unseeded_readings(stg: DataFrame, seed: DataFrame) -> DataFrame:
    """Distinct staged names matching no seed name exactly, with their reading
    count and the seed name they match loosely (smallest by code points)."""
    per_name = stg.where(F.col("city_name").isNotNull()).groupBy("city_name").agg(
        F.count(F.lit(1)).alias("readings")
    )
    seed_names = seed.select("city_name").where(F.col("city_name").isNotNull()).distinct()
    unseeded = per_name.join(seed_names, "city_name", "left_anti")
    probes = unseeded.select("city_name", "readings", loose_name(F.col("city_name")).alias("loose"))
    targets = seed_names.select(F.col("city_name").alias("seed_match"), loose_name(F.col("city_name")).alias("loose"))
    matched = probes.join(targets, "loose", "left")
    return matched.groupBy("city_name").agg(
        F.first("readings").cast("long").alias("readings"), F.min("seed_match").alias("seed_match")
    )


def seed_duplicate_names(seed: DataFrame, stg: DataFrame) -> DataFrame:
    """Seed names carried by several ids, their ids, readings and fact fan-out."""
    names = seed.where(F.col("city_name").isNotNull()).groupBy("city_name").agg(
        F.sort_array(F.collect_list("city_id")).alias("city_ids"), F.count(F.lit(1)).alias("n_ids")
    )
    repeated = names.where(F.col("n_ids") > 1)
    readings = (
        stg.where(F.col("api_call_timestamp").isNotNull())
        .join(repeated.select("city_name"), "city_name", "left_semi")
        .groupBy("city_name")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    joined = repeated.join(readings, "city_name", "left")
    n = F.coalesce(F.col("readings"), F.lit(0)).cast("long")
    return joined.select("city_name", "city_ids", n.alias("readings"), (n * F.col("n_ids")).cast("long").alias("fact_rows"))


def temperature_percentiles(stg: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of temperature per exact name.

    ``percentile_approx`` keeps a mergeable quantile summary per group
    (partial aggregation), with rank error about n / ``accuracy``.
    """
    rows = stg.where(F.col("city_name").isNotNull() & F.col("temperature").isNotNull())
    q = F.percentile_approx("temperature", [0.5, 0.9], accuracy)
    per_city = rows.groupBy("city_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per_city.select("city_name", F.col("n").cast("long"), F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def distinct_fetch_times(raw: DataFrame, rsd: float = 0.007) -> DataFrame:
    """Approximate distinct fetch instants per exact name (HyperLogLog++).

    ``rsd=0.007`` gives sketches of 2^15 registers (about 26 KB per group and
    partial aggregate) with a relative standard error near 0.6%, so a 5%
    error bound sits about 8 standard errors out and holds for every city even
    with millions of them; small counts are nearly exact (linear counting).
    The sketches merge map-side, so no city's instants meet in one task.
    """
    rows = raw.where(F.col("city_name").isNotNull() & F.col("api_call_timestamp").isNotNull())
    return rows.groupBy("city_name").agg(F.approx_count_distinct("api_call_timestamp", rsd).cast("long").alias("approx_times"))
