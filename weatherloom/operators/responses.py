"""Screening of logged API responses.

Each fetch attempt is classified, first match wins:

``transport_error``  no response arrived (NULL status)
``http_error``       status 400 or more
``malformed``        body NULL or not strict JSON (RFC 8259)
``not_object``       valid JSON whose value is not an object
``api_error``        an object with a top-level ``error`` key, whatever its value
``accepted``         anything else

The reason never carries the API key: transport and HTTP error texts have
every ``access_key`` value replaced.  Everything is a column expression, so
classification is a narrow map step; the log's redelivered copies are removed
afterwards on the small classified rows, not on the bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.functions.casts import to_double, to_int
from weatherloom.functions.documents import (
    add_top_level_member,
    first_element,
    leaf,
    parse_text_leaves,
    path_present,
    starts_as_object,
    strict_variant,
    text_leaf_schema,
    variant_text,
)
from weatherloom.functions.redact import redact_access_key
from weatherloom.functions.timefmt import format_iso_local
from weatherloom.session import configure_session
from weatherloom.sources.layout import write_partitioned

ACCEPTED = "accepted"
OUTCOMES = ["transport_error", "http_error", "malformed", "not_object", "api_error", ACCEPTED]

RESPONSE_KEY_COLUMNS = ["response_id", "run_id", "requested_city", "attempt", "status_code", "fetched_at"]


def outcome_columns(status: Column, doc: Column, error: Column) -> tuple[Column, Column]:
    """(outcome, reason) from the status, the strict VARIANT of the body
    (NULL when the body is missing or not strict JSON) and the error text.

    The outcome refers to the parsed document twice and the reason to the
    outcome several times, so callers project them in separate steps: the
    optimizer keeps a costly expression that is used more than once in its
    own projection instead of repeating it.
    """
    outcome = (
        F.when(status.isNull(), F.lit("transport_error"))
        .when(status >= 400, F.lit("http_error"))
        .when(doc.isNull(), F.lit("malformed"))
        .when(~F.col("__object"), F.lit("not_object"))
        .when(path_present(doc, "error"), F.lit("api_error"))
        .otherwise(F.lit(ACCEPTED))
    )
    kind = F.col("outcome")
    reason = (
        F.when(kind.isin("transport_error", "http_error"), redact_access_key(error))
        .when(kind == "api_error", variant_text(doc, "error.info"))
        .when(kind == "malformed", F.lit("malformed JSON"))
        .when(kind == "not_object", F.lit("not a JSON object"))
    )
    return outcome, reason


def distinct_attempts(responses: DataFrame) -> DataFrame:
    """Drop redelivered copies of a log row (copies share their response_id)."""
    return responses.dropDuplicates(["response_id"])


def classify_responses(responses: DataFrame, keep: list[str] | None = None, distinct: bool = True) -> DataFrame:
    """One row per response_id with its outcome and secret-free reason.

    ``keep`` lists extra input columns to carry along (for example ``body``).
    With ``distinct=False`` redelivered copies are kept (one row per log row).
    """
    configure_session(responses.sparkSession)
    carried = [*RESPONSE_KEY_COLUMNS, *(keep or [])]
    outcome, reason = outcome_columns(F.col("status_code"), F.col("__doc"), F.col("error"))
    parsed = responses.select(
        *carried,
        "error",
        strict_variant(F.col("body")).alias("__doc"),
        starts_as_object(F.col("body")).alias("__object"),
    )
    judged = parsed.select(*carried, "error", "__doc", outcome.alias("outcome"))
    classified = judged.select(*carried, "outcome", reason.alias("reason"))
    return distinct_attempts(classified) if distinct else classified


def split_responses(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) from classified responses; together they are all of them."""
    accepted = classified.where(F.col("outcome") == ACCEPTED)
    rejected = classified.where(F.col("outcome") != ACCEPTED)
    return accepted, rejected


def rejected_responses(classified: DataFrame) -> DataFrame:
    """The quarantine: attempts that cannot be loaded, with outcome and reason."""
    _, rejected = split_responses(classified)
    return rejected.select(
        "response_id", "run_id", "requested_city", "attempt", "fetched_at", "outcome", "reason"
    )


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Keep rejected attempts, partitioned by fetch date, for inspection and replay."""
    dated = rejected.withColumn("fetch_date", F.to_date("fetched_at"))
    write_partitioned(dated, path, ["fetch_date"], ["fetched_at", "response_id"], mode="append")


def metadata_json(city: Column, fetched_at: Column, status: Column) -> Column:
    """The ``_metadata`` object: requested city, one instant for both times, status."""
    when = format_iso_local(fetched_at)
    return F.to_json(
        F.struct(
            city.alias("city_name"),
            when.alias("api_call_timestamp"),
            when.alias("ingestion_timestamp"),
            status.alias("status_code"),
        ),
        {"ignoreNullFields": "false"},
    )


def stamp(accepted: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Attach ingest metadata to each accepted document.

    The envelope is the body with one more top-level member, ``_metadata``;
    every other member is kept verbatim.  ``city_name`` is the city that was
    requested, not the API's own place name.  ``keep`` carries extra columns.
    """
    ts = F.col("fetched_at")
    meta = metadata_json(F.col("requested_city"), ts, F.col("status_code"))
    return accepted.select(
        "response_id",
        *(keep or []),
        F.col("requested_city").alias("city_name"),
        ts.alias("api_call_timestamp"),
        ts.alias("ingestion_timestamp"),
        "status_code",
        add_top_level_member(F.col("body"), "_metadata", meta).alias("envelope"),
    )


SUMMARY_SCHEMA = text_leaf_schema(
    ["location.name", "current.temperature", "current.humidity"], arrays=["current.weather_descriptions"]
)


def summarize_responses(accepted: DataFrame) -> DataFrame:
    """The API's place name, temperature, humidity and first description or 'N/A'."""
    doc = parse_text_leaves(F.col("body"), SUMMARY_SCHEMA)
    descriptions = leaf(doc, "current.weather_descriptions")
    return accepted.select(
        "response_id",
        leaf(doc, "location.name").alias("api_city"),
        to_double(leaf(doc, "current.temperature")).alias("temperature"),
        to_int(leaf(doc, "current.humidity")).alias("humidity"),
        F.when(F.size(descriptions) > 0, first_element(descriptions)).otherwise(F.lit("N/A")).alias("description"),
    )


def api_error_summary(classified: DataFrame) -> DataFrame:
    """Per fetch date and outcome: attempts and distinct requested cities."""
    return classified.groupBy(F.to_date("fetched_at").alias("fetch_date"), "outcome").agg(
        F.count(F.lit(1)).alias("attempts"), F.countDistinct("requested_city").alias("cities")
    )


def retry_outcomes(classified: DataFrame) -> DataFrame:
    """Per run and requested city: attempts, how the last one ended, any success.

    The last attempt is the highest ``attempt``, then the latest fetch, then
    the highest response_id.
    """
    last = F.max_by("outcome", F.struct("attempt", "fetched_at", "response_id"))
    return classified.groupBy("run_id", "requested_city").agg(
        F.count(F.lit(1)).alias("attempts"),
        last.alias("last_outcome"),
        F.bool_or(F.col("outcome") == ACCEPTED).alias("succeeded"),
    )


def outcome_totals(classified: DataFrame) -> DataFrame:
    """Per outcome: attempts and the latest fetch time."""
    return classified.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("fetched_at").alias("last_fetched_at")
    )
