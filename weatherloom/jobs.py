"""Jobs over a folder of tables.

Each function takes a session and the folder holding the stored tables
(``weather_raw``, ``weather_responses``, ``weather_envelopes``, ``city_seed``,
``quality_rules`` as ``<name>.parquet``) and returns a DataFrame.  Jobs that
write return what they wrote, read back: lasting tables lie in the warehouse,
everything else under the session's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.functions.timefmt import instant
from weatherloom.operators import anomalies, append, attribution, audits, quality, responses, search
from weatherloom.operators import envelopes as envelope_ops
from weatherloom.plans import cleaning, dashboard, incremental, ingest, models, reports, warehouse
from weatherloom.session import configure_session, register_checkpoints, scratch_path, table_path_in_warehouse
from weatherloom.sources import seed as seed_source
from weatherloom.sources.envelopes import read_envelope_lines, write_envelopes
from weatherloom.sources.tables import path_relation, read_table, stream_location, table_path
from weatherloom.streaming import pipelines

AS_OF = reports.AS_OF
SEED_TABLE = "seeds.city_seed"


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(configure_session(spark), root, "weather_raw")


def _seed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "city_seed")


def _stg(spark: SparkSession, root: str) -> DataFrame:
    return models.stg_weather(_raw(spark, root))


def _rebuilt(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write a whole new version of a mart beside the warehouse's tables and read it back.

    Readers of an earlier version are not disturbed; ``refresh_warehouse``
    decides which version carries the published name.
    """
    version = table_path_in_warehouse(spark, f"marts/{name}/v")
    rows.write.mode("error").parquet(version)
    return spark.read.schema(rows.schema).parquet(version)


# --- models -----------------------------------------------------------------


def stg_weather(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging of the raw table, exposed as the view ``stg_weather``."""
    return warehouse.staging_view(configure_session(spark), path_relation(table_path(root, "weather_raw")))


def dim_cities(spark: SparkSession, root: str) -> DataFrame:
    """Seed rows observed at least once in staging; rebuilds the table."""
    return _rebuilt(spark, "dim_cities", models.dim_cities(_seed(spark, root), _stg(spark, root)))


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct fetch instant with key and calendar attributes; rebuilds the table."""
    return _rebuilt(spark, "dim_time", models.dim_time(_stg(spark, root)))


def fact_weather(spark: SparkSession, root: str) -> DataFrame:
    """One row per staged reading of a seeded city (per seed row of its name); rebuilds the table."""
    return _rebuilt(spark, "fact_weather", models.fact_weather(_stg(spark, root), _seed(spark, root)))


# --- reports ----------------------------------------------------------------


def city_report_24h(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 24-hour report per city at 2024-03-31 00:00, warmest first."""
    return reports.city_report_staged(_stg(spark, root), _seed(spark, root), AS_OF, 24, "avg_temp_24h")


def city_report_7d(spark: SparkSession, root: str) -> DataFrame:
    """The same report over a 168-hour window."""
    return reports.city_report_staged(_stg(spark, root), _seed(spark, root), AS_OF, 168, "avg_temp_7d")


def daily_city_report(spark: SparkSession, root: str) -> DataFrame:
    """Per city and calendar day: rounded mean, extremes and readings over all history."""
    return reports.daily_city_report(reports.staged_source(_stg(spark, root), _seed(spark, root)))


def city_reading_stats(spark: SparkSession, root: str) -> DataFrame:
    """All-time per city: readings, readings with a temperature, mean, extremes, first and last times."""
    return reports.city_reading_stats(reports.staged_source(_stg(spark, root), _seed(spark, root)))


def monthly_city_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per city and calendar month: readings and rounded mean temperature."""
    return reports.monthly_city_summary(reports.staged_source(_stg(spark, root), _seed(spark, root)))


def weekend_weekday_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Per city, weekend against weekday readings and rounded mean temperature."""
    return reports.weekend_weekday_temperature(reports.staged_source(_stg(spark, root), _seed(spark, root)))


def hourly_report_series(spark: SparkSession, root: str) -> DataFrame:
    """The 24-hour city report as it read at every hour of the span, each hour seeing only its past."""
    return reports.hourly_report_series(_stg(spark, root), _seed(spark, root))


def busiest_cities(spark: SparkSession, root: str) -> DataFrame:
    """The ten cities with the most fact readings, ranked, ties by name."""
    return reports.busiest_cities(reports.staged_source(_stg(spark, root), _seed(spark, root)))


def description_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fact readings and distinct city ids per first weather description."""
    return reports.description_counts(_stg(spark, root), _seed(spark, root))


def readings_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Each fact reading with its city and calendar attributes."""
    return reports.readings_enriched(_stg(spark, root), _seed(spark, root))


def readings_last_24h(spark: SparkSession, root: str) -> DataFrame:
    """Staged readings fetched at or after 24 hours before the report instant."""
    return reports.readings_since(_stg(spark, root), AS_OF, 24)


def restated_daily_reports(spark: SparkSession, root: str) -> DataFrame:
    """Daily city reports that late data changed: as they stood at the end of the day, and now."""
    return reports.restated_daily_reports(_stg(spark, root), _seed(spark, root))


def city_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Per observed city: latest conditions, change since the day before, last 24 hours, freshness."""
    return dashboard.city_dashboard(_stg(spark, root), _seed(spark, root), AS_OF)


def temperature_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each temperature against the preceding seven days of its city."""
    return anomalies.temperature_anomaly_scores(_stg(spark, root))


def attribute_repeated_cities(spark: SparkSession, root: str) -> DataFrame:
    """Each reading of a seeded name with the one seed city nearest to its coordinates."""
    return attribution.attribute_repeated_cities(_stg(spark, root), _seed(spark, root))


# --- quality ----------------------------------------------------------------


def _relations(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    stg = _stg(spark, root)
    cities = models.dim_cities(_seed(spark, root), stg)
    return {
        "stg_weather": stg,
        "dim_cities": cities,
        "dim_time": models.dim_time(stg),
        "fact_weather": models.fact_weather(stg, cities),
    }


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """Every enabled declared rule over staging and marts; publishes nothing."""
    # The typed rows are kept for the run: each rule reads them, none parses the documents again.
    register_checkpoints(spark)
    stg = _stg(spark, root).checkpoint()
    relations = {"stg_weather": stg, **warehouse.build_marts(stg, _seed(spark, root))}
    return quality.run_checks(relations, read_table(spark, root, "quality_rules"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every staging column, in one pass."""
    return quality.null_counts(_stg(spark, root), models.STAGING_COLUMNS)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Reading keys held by more than one fact row."""
    return quality.unique_violations(models.fact_weather(_stg(spark, root), _seed(spark, root)), "weather_id")


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose city or time key has no parent row."""
    rel = _relations(spark, root)
    fact = rel["fact_weather"]
    cols = ["weather_id", "city_id", "time_id"]
    by_city = quality.relationship_orphans(fact, "city_id", rel["dim_cities"], "city_id")
    by_time = quality.relationship_orphans(fact, "time_id", rel["dim_time"], "time_id")
    return by_city.select(*cols, F.lit("city_id").alias("checked_column")).unionByName(
        by_time.select(*cols, F.lit("time_id").alias("checked_column"))
    )


def raw_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Newest fetch time over the raw table, its age and status at the report instant."""
    return quality.freshness(_raw(spark, root), "api_call_timestamp", AS_OF)


def city_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Freshness per distinct seed name (exact match in raw)."""
    return quality.freshness_by_key(_seed(spark, root), _raw(spark, root), "city_name", "api_call_timestamp", AS_OF)


def stale_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a seeded city's newest reading was two hours old or older."""
    return quality.stale_periods(_seed(spark, root), _raw(spark, root), "city_name", "api_call_timestamp", AS_OF)


def warehouse_smoke_check(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of staging, the marts and the 24-hour report."""
    return warehouse.smoke_check(warehouse.report_relations(_stg(spark, root), _seed(spark, root)))


# --- fetch log --------------------------------------------------------------


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(configure_session(spark), root, "weather_responses")


def classify_responses(spark: SparkSession, root: str) -> DataFrame:
    """Outcome and secret-free reason of every distinct fetch attempt."""
    return responses.classify_responses(_responses(spark, root))


def rejected_responses(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of attempts that cannot be loaded, also written under the checkpoint folder."""
    rejected = responses.rejected_responses(responses.classify_responses(_responses(spark, root)))
    path = scratch_path(spark, "quarantine")
    responses.write_quarantine(rejected, path)
    return spark.read.parquet(path).select(*rejected.columns)


def stamp_accepted_responses(spark: SparkSession, root: str) -> DataFrame:
    """Accepted documents with ingest metadata attached."""
    classified = responses.classify_responses(_responses(spark, root), keep=["body"])
    accepted, _ = responses.split_responses(classified)
    return responses.stamp(accepted)


def envelope_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write stamped documents as JSON Lines once and read them back without a schema."""
    stamped = stamp_accepted_responses(spark, root)
    path = scratch_path(spark, "handoff")
    write_envelopes(stamped, path)
    return envelope_ops.read_back_summary(read_envelope_lines(spark, path))


def response_summary(spark: SparkSession, root: str) -> DataFrame:
    """Place name, temperature, humidity and first description of accepted responses."""
    classified = responses.classify_responses(_responses(spark, root), keep=["body"])
    accepted, _ = responses.split_responses(classified)
    return responses.summarize_responses(accepted)


def api_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily attempts and distinct requested cities per fetch outcome."""
    return responses.api_error_summary(responses.classify_responses(_responses(spark, root)))


def retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per run and requested city: attempts, how the last attempt ended, whether any succeeded."""
    return responses.retry_outcomes(responses.classify_responses(_responses(spark, root)))


def load_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per run: responses, extracted, offered and inserted counts of an ingest."""
    # The outcomes are checkpointed, without the bodies: both the plan and the counts read them.
    log = ingest.classify_log(_responses(spark, root)).drop("body", "reason").checkpoint()
    stored = _raw(spark, root)
    planned = ingest.response_winners(log, stored, append.max_id(stored))
    return ingest.run_metrics(log, planned, classified=True)


# --- hand-off files -----------------------------------------------------------


def _envelopes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(configure_session(spark), root, "weather_envelopes")


def envelope_to_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Metadata of each hand-off line lifted into raw-table columns, without validation."""
    return envelope_ops.envelope_to_raw_rows(_envelopes(spark, root))


def apply_column_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Ingestion time defaulted to the file's arrival where the metadata omits it; the source label."""
    rows = envelope_ops.apply_defaults(envelope_ops.lift_metadata(_envelopes(spark, root)))
    return rows.select("batch_file", "line_no", "ingestion_timestamp", "source", "defaulted")


def validate_envelope_batches(spark: SparkSession, root: str) -> DataFrame:
    """Per hand-off file: failure counts and whether the whole file may be loaded."""
    return envelope_ops.validate_batches(envelope_ops.lift_metadata(_envelopes(spark, root)))


def unstored_envelope_keys(spark: SparkSession, root: str) -> DataFrame:
    """Reading keys of hand-off lines not yet in raw, with their earliest line and copy count."""
    return envelope_ops.unstored_keys(envelope_ops.lift_metadata(_envelopes(spark, root)), _raw(spark, root))


def assign_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids a load of the hand-off files would give the rows it stores."""
    parsed = ingest.envelope_rows(_envelopes(spark, root)).drop("line").checkpoint()
    stored = _raw(spark, root)
    planned = ingest.envelope_winners(parsed, stored, append.max_id(stored))
    return planned.select("batch_file", "line_no", "id")


# --- raw table --------------------------------------------------------------


def raw_city_time_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of one city within a fetch-time range (pushed-down filters)."""
    rows = search.lookup(_raw(spark, root), "Kestrel Bay", "2024-03-01 00:00:00", "2024-03-08 00:00:00")
    return rows.select("id", "city_name", "api_call_timestamp", "ingestion_timestamp", "source")


def raw_json_value_search(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose document has a given text value at a given path."""
    rows = search.where_json_equals(_raw(spark, root), "current.wind_dir", "NNE")
    return rows.select("id", "city_name", "api_call_timestamp")


def raw_json_path_missing(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose document lacks a given key path."""
    rows = search.where_json_missing(_raw(spark, root), "current.temperature")
    return rows.select("id", "city_name", "api_call_timestamp")


def raw_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Reading keys stored more than once, with their ids and the id a first-write-wins load keeps."""
    return audits.duplicate_keys(_raw(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows stored more than an hour after their fetch time."""
    return audits.late_arrivals(_raw(spark, root))


def payload_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    """How often each top-level and second-level key appears in stored documents."""
    return audits.payload_key_inventory(_raw(spark, root))


def strict_cast_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values a strict staging would refuse; the offending raw rows are quarantined."""
    raw = _raw(spark, root)
    found = scratch_path(spark, "cast_violations")
    audits.strict_cast_violations(raw).write.mode("error").parquet(found)
    violations = spark.read.parquet(found)
    quarantine = scratch_path(spark, "cast_quarantine")
    raw.join(violations.select("id").distinct(), "id", "left_semi").write.mode("error").parquet(quarantine)
    return violations


def extract_extra_fields(spark: SparkSession, root: str) -> DataFrame:
    """Document fields staging ignores (wind degree, daylight flag, fine particles, UTC offset)."""
    return audits.extract_extra_fields(_raw(spark, root))


def missing_poll_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per city: clock hours of the span with and without a stored reading."""
    return audits.poll_coverage(_raw(spark, root), "2024-01-01 00:00:00", AS_OF)


def unseeded_city_readings(spark: SparkSession, root: str) -> DataFrame:
    """Staged names matching no seed name exactly, with the seed name they match loosely."""
    return audits.unseeded_readings(_stg(spark, root), _seed(spark, root))


def seed_duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    """Seed names listed under several ids and how many fact rows they fan out into."""
    return audits.seed_duplicate_names(_seed(spark, root), _stg(spark, root))


def approx_temperature_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of staged temperature per city."""
    return audits.temperature_percentiles(_stg(spark, root))


def approx_distinct_fetch_times(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct fetch instants per city name."""
    return audits.distinct_fetch_times(_raw(spark, root))


def _replace_raw(spark: SparkSession, root: str, rebuild) -> DataFrame:
    """Register the stored raw table under a catalog name, write its rebuilt
    version to a new folder, and repoint the name only once that is complete."""
    database = f"raw_{uuid.uuid4().hex[:12]}"
    location = table_path_in_warehouse(spark, f"{database}.db")
    warehouse.publish(spark, database, {"weather_data": table_path(root, "weather_raw")}, location)
    target = table_path_in_warehouse(spark, "raw_rebuilt")
    rebuilt = rebuild(spark, _raw(spark, root), target)
    warehouse.publish(spark, database, {"weather_data": target}, location)
    return rebuilt


def rewrite_raw_layout(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite raw partitioned by date and sorted by city and time; the table
    name is repointed to the new layout once it is complete."""
    return _replace_raw(spark, root, warehouse.rewrite_raw_layout)


def dedupe_raw_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repaired raw table with one row per key (the first written), put in
    place of the old one once complete."""
    return _replace_raw(spark, root, warehouse.repair_raw_keys)


# --- warehouse --------------------------------------------------------------


def _load_seed(spark: SparkSession, root: str) -> DataFrame:
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/city_seed"
    return seed_source.load_seed(configure_session(spark), table_path(root, "city_seed"), SEED_TABLE, folder, fmt="parquet")


def load_city_seed(spark: SparkSession, root: str) -> DataFrame:
    """Replace the seed table ``seeds.city_seed`` with the curated list; returns the table."""
    return _load_seed(spark, root)


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Seed load, staging view, mart rebuild, quality gate, publication."""
    seed = _load_seed(spark, root)
    rules = read_table(spark, root, "quality_rules")
    return warehouse.refresh(spark, table_path(root, "weather_raw"), seed, rules, table_path_in_warehouse(spark, "refreshed"))


def refresh_publish_history(spark: SparkSession, root: str) -> DataFrame:
    """A refresh a week ago under key rules only, then today's under every rule: what readers see after each."""
    raw, rules = _raw(spark, root), read_table(spark, root, "quality_rules")
    last_week = raw.where(F.col("ingestion_timestamp") < instant("2024-03-24 00:00:00"))
    refreshes = [(last_week, rules.where(F.col("rule") == "relationships")), (raw, rules)]
    base = table_path_in_warehouse(spark, "history")
    return warehouse.publish_history(spark, refreshes, _load_seed(spark, root), base, f"history_{uuid.uuid4().hex[:12]}")


def publish_clean_marts(spark: SparkSession, root: str) -> DataFrame:
    """A refresh that publishes the marts without the rows that break a rule; returns the rows set aside."""
    seed, rules = _load_seed(spark, root), read_table(spark, root, "quality_rules")
    base = table_path_in_warehouse(spark, "cleaned")
    return cleaning.publish_clean_marts(spark, _raw(spark, root), seed, rules, base, f"cleaned_{uuid.uuid4().hex[:12]}")


def incremental_mart_update(spark: SparkSession, root: str) -> DataFrame:
    """The marts grown from each week's newly arrived raw rows; returns what every week added."""
    path = table_path_in_warehouse(spark, "incremental")
    return incremental.update_by_week(spark, _raw(spark, root), _seed(spark, root), path)


# --- streaming --------------------------------------------------------------


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_stage_weather(spark: SparkSession, root: str) -> DataFrame:
    """Staging run as a stream over the raw files; returns the staging table."""
    folder, glob = stream_location(spark, root, "weather_raw")
    out, ckpt = scratch_path(spark, "stream_stg"), scratch_path(spark, "stream_stg_ckpt")
    _await(pipelines.stage_weather_stream(pipelines.raw_stream(spark, folder, glob=glob), out, ckpt))
    return spark.read.parquet(out).select(*models.STAGING_COLUMNS)


def stream_city_report_24h(spark: SparkSession, root: str) -> DataFrame:
    """The 24-hour city report kept current by a stream over the raw files; returns its last snapshot."""
    folder, glob = stream_location(spark, root, "weather_raw")
    out, ckpt = scratch_path(spark, "stream_report"), scratch_path(spark, "stream_report_ckpt")
    query, sink = pipelines.city_report_stream(
        pipelines.raw_stream(spark, folder, glob=glob), _seed(spark, root), out, ckpt
    )
    _await(query)
    report = sink.read(spark)
    return report.orderBy(F.col("avg_temp_24h").desc_nulls_first(), F.col("city_name").asc())


def stream_hourly_city_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly windows per city maintained by a stream over the raw files, late rows included."""
    folder, glob = stream_location(spark, root, "weather_raw")
    out, ckpt = scratch_path(spark, "stream_hourly"), scratch_path(spark, "stream_hourly_ckpt")
    query, sink = pipelines.hourly_city_counts_stream(
        pipelines.raw_stream(spark, folder, glob=glob), out, ckpt
    )
    _await(query)
    return sink.read(spark)


def stream_latest_reading(spark: SparkSession, root: str) -> DataFrame:
    """The newest reading per city, kept as streaming state over the raw files."""
    folder, glob = stream_location(spark, root, "weather_raw")
    out, ckpt = scratch_path(spark, "stream_latest"), scratch_path(spark, "stream_latest_ckpt")
    query, sink = pipelines.latest_reading_stream(
        pipelines.raw_stream(spark, folder, glob=glob), out, ckpt
    )
    _await(query)
    return sink.read(spark).select("city_name", "id", "api_call_timestamp", "temperature", "humidity")


def stream_response_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Running outcome counts over the fetch log read as a stream, copies counted once."""
    folder, glob = stream_location(spark, root, "weather_responses")
    out, ckpt = scratch_path(spark, "stream_outcomes"), scratch_path(spark, "stream_outcomes_ckpt")
    query, sink = pipelines.response_outcomes_stream(
        pipelines.response_stream(spark, folder, glob=glob), out, ckpt
    )
    _await(query)
    return sink.read(spark).select("outcome", "attempts", "last_fetched_at")
