"""Each job against an independent DuckDB statement over the same tables."""

from __future__ import annotations

import pytest
from compare import assert_same, data_root

from weatherloom import jobs
from weatherloom.operators import audits_sql, envelopes_sql, responses_sql
from weatherloom.plans import history_sql, models_sql

CASES = {
    "stg_weather": models_sql.STG_WEATHER_SQL,
    "dim_cities": models_sql.DIM_CITIES_SQL,
    "dim_time": models_sql.DIM_TIME_SQL,
    "fact_weather": models_sql.FACT_WEATHER_SQL,
    "city_report_24h": models_sql.CITY_REPORT_24H_SQL,
    "city_report_7d": models_sql.CITY_REPORT_7D_SQL,
    "daily_city_report": models_sql.DAILY_CITY_REPORT_SQL,
    "city_reading_stats": models_sql.CITY_READING_STATS_SQL,
    "monthly_city_summary": models_sql.MONTHLY_CITY_SUMMARY_SQL,
    "weekend_weekday_temperature": models_sql.WEEKEND_WEEKDAY_TEMPERATURE_SQL,
    "busiest_cities": models_sql.BUSIEST_CITIES_SQL,
    "description_counts": models_sql.DESCRIPTION_COUNTS_SQL,
    "readings_enriched": models_sql.READINGS_ENRICHED_SQL,
    "readings_last_24h": models_sql.READINGS_LAST_24H_SQL,
    "hourly_report_series": models_sql.HOURLY_REPORT_SERIES_SQL,
    "check_not_null": models_sql.CHECK_NOT_NULL_SQL,
    "check_unique": models_sql.CHECK_UNIQUE_SQL,
    "check_relationships": models_sql.CHECK_RELATIONSHIPS_SQL,
    "warehouse_smoke_check": models_sql.WAREHOUSE_SMOKE_CHECK_SQL,
    "quality_suite": models_sql.QUALITY_SUITE_SQL,
    "refresh_warehouse": models_sql.QUALITY_SUITE_SQL,
    "stale_periods": history_sql.STALE_PERIODS_SQL,
    "city_dashboard": history_sql.CITY_DASHBOARD_SQL,
    "restated_daily_reports": history_sql.RESTATED_DAILY_REPORTS_SQL,
    "classify_responses": responses_sql.CLASSIFY_RESPONSES_SQL,
    "rejected_responses": responses_sql.REJECTED_RESPONSES_SQL,
    "response_summary": responses_sql.RESPONSE_SUMMARY_SQL,
    "api_error_summary": responses_sql.API_ERROR_SUMMARY_SQL,
    "retry_outcomes": responses_sql.RETRY_OUTCOMES_SQL,
    "envelope_to_raw_rows": envelopes_sql.ENVELOPE_TO_RAW_ROWS_SQL,
    "apply_column_defaults": envelopes_sql.APPLY_COLUMN_DEFAULTS_SQL,
    "validate_envelope_batches": envelopes_sql.VALIDATE_ENVELOPE_BATCHES_SQL,
    "unstored_envelope_keys": envelopes_sql.UNSTORED_ENVELOPE_KEYS_SQL,
    "raw_city_time_lookup": audits_sql.RAW_CITY_TIME_LOOKUP_SQL,
    "raw_duplicate_keys": audits_sql.RAW_DUPLICATE_KEYS_SQL,
    "dedupe_raw_keys": audits_sql.DEDUPE_RAW_KEYS_SQL,
    "rewrite_raw_layout": audits_sql.REWRITE_RAW_LAYOUT_SQL,
    "late_arrivals": audits_sql.LATE_ARRIVALS_SQL,
    "raw_freshness": audits_sql.RAW_FRESHNESS_SQL,
    "city_freshness": audits_sql.CITY_FRESHNESS_SQL,
    "missing_poll_hours": audits_sql.MISSING_POLL_HOURS_SQL,
    "seed_duplicate_names": audits_sql.SEED_DUPLICATE_NAMES_SQL,
    "load_city_seed": audits_sql.LOAD_CITY_SEED_SQL,
    "raw_json_value_search": audits_sql.RAW_JSON_VALUE_SEARCH_SQL,
    "raw_json_path_missing": audits_sql.RAW_JSON_PATH_MISSING_SQL,
    "extract_extra_fields": audits_sql.EXTRACT_EXTRA_FIELDS_SQL,
    "strict_cast_violations": audits_sql.STRICT_CAST_VIOLATIONS_SQL,
    "stream_stage_weather": models_sql.STG_WEATHER_SQL,
    "stream_city_report_24h": models_sql.CITY_REPORT_24H_SQL,
    "stream_hourly_city_counts": audits_sql.STREAM_HOURLY_CITY_COUNTS_SQL,
    "stream_latest_reading": audits_sql.STREAM_LATEST_READING_SQL,
    "stream_response_outcomes": responses_sql.STREAM_RESPONSE_OUTCOMES_SQL,
}
ORDERED = {"city_report_24h", "city_report_7d", "busiest_cities", "stream_city_report_24h"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    root = data_root(scale)
    assert_same(getattr(jobs, name)(spark, root), CASES[name], root, ordered=name in ORDERED)
