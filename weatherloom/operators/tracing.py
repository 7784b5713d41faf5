"""Where every reading went: fetch log, hand-off files, raw table, fact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.functions.casts import to_double
from weatherloom.functions.documents import leaf, parse_text_leaves, text_leaf_schema
from weatherloom.operators.envelopes import lift_metadata
from weatherloom.operators.responses import distinct_attempts
from weatherloom.plans.ingest import accepted_for_load, classify_log

READING = ["city_name", "api_call_timestamp"]
PLACES = ["logged", "handed_off", "stored"]
TEMPERATURE = "current.temperature"


def _seen(rows: DataFrame, place: str, document: str, *keep: str) -> DataFrame:
    """The readings of ``rows`` with their temperature, marked as seen in ``place``."""
    known = rows.where(F.col(READING[0]).isNotNull() & F.col(READING[1]).isNotNull())
    # The text gets its own projection, because the conversion names it more than once.
    text = leaf(parse_text_leaves(F.col(document), text_leaf_schema([TEMPERATURE])), TEMPERATURE)
    read = known.select(*READING, text.alias("temperature"), *keep)
    return read.withColumns({"temperature": to_double(F.col("temperature")), "place": F.lit(place)})


def trace_readings(
    responses: DataFrame, lines: DataFrame, raw: DataFrame, seed: DataFrame, parsed: bool = False
) -> DataFrame:
    """One row per reading (city name and fetch time) found in any of the three places.

    ``logged``, ``handed_off`` and ``stored`` count its accepted responses, its
    hand-off lines and its raw rows; ``facts`` its rows in the fact table: one
    for each raw row and seed city of that name.  More than one of
    ``temperatures`` means that its documents disagree; a missing temperature
    counts as one.

    Only keys and temperatures are shuffled, after a partial count.
    ``parsed=True`` means ``responses`` already went through ``classify_log``
    and ``lines`` through ``envelope_rows``, as the loads leave them in their
    work folders.
    """
    log = responses if parsed else classify_log(responses)
    accepted = accepted_for_load(log).withColumnsRenamed(
        {"requested_city": "city_name", "fetched_at": "api_call_timestamp"}
    )
    places = [
        distinct_attempts(_seen(accepted, "logged", "body", "response_id")).drop("response_id"),
        _seen(lines if parsed else lift_metadata(lines), "handed_off", "line"),
        _seen(raw, "stored", "api_response"),
    ]
    # Counted per temperature first, so a reading with very many copies is a few rows.
    counts = [F.count_if(F.col("place") == place).alias(place) for place in PLACES]
    by_temperature = reduce(DataFrame.unionByName, places).groupBy(*READING, "temperature").agg(*counts)
    readings = by_temperature.groupBy(*READING).agg(
        *(F.sum(place).alias(place) for place in PLACES), F.count("*").alias("temperatures")
    )
    listed = seed.groupBy("city_name").agg(F.count("*").alias("listed"))
    facts = F.col("stored") * F.coalesce("listed", F.lit(0))
    fate = F.when(F.col("stored") == 0, "not stored").when(facts == 0, "unseeded").otherwise("reported")
    return readings.join(listed, "city_name", "left").select(
        *READING, *PLACES, facts.alias("facts"), "temperatures", fate.alias("fate")
    )
