"""Reference SQL (DuckDB) for searches and audits of the raw table and seed."""

from weatherloom.plans.models_sql import STAGING_CTE

RAW_CITY_TIME_LOOKUP_SQL = """
SELECT id, city_name, api_call_timestamp, ingestion_timestamp, source FROM weather_raw
WHERE city_name = 'Kestrel Bay'
  AND api_call_timestamp >= TIMESTAMP '2024-03-01 00:00:00' AND api_call_timestamp < TIMESTAMP '2024-03-08 00:00:00'"""

RAW_DUPLICATE_KEYS_SQL = """
SELECT city_name, api_call_timestamp, COUNT(*) AS n_rows, list_sort(list(id)) AS ids, MIN(id) AS keep_id
FROM weather_raw WHERE city_name IS NOT NULL AND api_call_timestamp IS NOT NULL
GROUP BY city_name, api_call_timestamp HAVING COUNT(*) > 1"""

DEDUPE_RAW_KEYS_SQL = """
SELECT id, city_name, api_response, ingestion_timestamp, api_call_timestamp, source, fetch_date FROM weather_raw
WHERE city_name IS NULL OR api_call_timestamp IS NULL
   OR id = (SELECT MIN(r.id) FROM weather_raw r
            WHERE r.city_name = weather_raw.city_name AND r.api_call_timestamp = weather_raw.api_call_timestamp)"""

REWRITE_RAW_LAYOUT_SQL = """
SELECT id, city_name, api_response, ingestion_timestamp, api_call_timestamp, source, fetch_date FROM weather_raw"""

LATE_ARRIVALS_SQL = """
SELECT id, city_name, api_call_timestamp, ingestion_timestamp,
       epoch_us(ingestion_timestamp - api_call_timestamp) / 1e6 AS delay_seconds
FROM weather_raw
WHERE api_call_timestamp IS NOT NULL AND ingestion_timestamp IS NOT NULL
  AND epoch_us(ingestion_timestamp - api_call_timestamp) > CAST(3600000000 AS BIGINT)"""

RAW_FRESHNESS_SQL = """
SELECT last_run,
       epoch_us(TIMESTAMP '2024-03-31 00:00:00' - last_run) / 1e6 AS age_seconds,
       CASE WHEN last_run IS NULL THEN 'no data'
            WHEN epoch_us(TIMESTAMP '2024-03-31 00:00:00' - last_run) < CAST(7200000000 AS BIGINT) THEN 'fresh'
            ELSE 'stale' END AS status
FROM (SELECT MAX(api_call_timestamp) AS last_run FROM weather_raw)"""

CITY_FRESHNESS_SQL = """
SELECT s.city_name, r.last_run,
       epoch_us(TIMESTAMP '2024-03-31 00:00:00' - r.last_run) / 1e6 AS age_seconds,
       CASE WHEN r.last_run IS NULL THEN 'no data'
            WHEN epoch_us(TIMESTAMP '2024-03-31 00:00:00' - r.last_run) < CAST(7200000000 AS BIGINT) THEN 'fresh'
            ELSE 'stale' END AS status
FROM (SELECT DISTINCT city_name FROM city_seed) s
LEFT JOIN (SELECT city_name, MAX(api_call_timestamp) AS last_run FROM weather_raw GROUP BY city_name) r
  ON r.city_name = s.city_name"""

MISSING_POLL_HOURS_SQL = """
SELECT city_name, COUNT(DISTINCT date_trunc('hour', api_call_timestamp)) AS hours_polled,
       2160 - COUNT(DISTINCT date_trunc('hour', api_call_timestamp)) AS hours_missing,
       MIN(date_trunc('hour', api_call_timestamp)) AS first_hour,
       MAX(date_trunc('hour', api_call_timestamp)) AS last_hour
FROM weather_raw
WHERE city_name IS NOT NULL
  AND api_call_timestamp >= TIMESTAMP '2024-01-01 00:00:00' AND api_call_timestamp < TIMESTAMP '2024-03-31 00:00:00'
GROUP BY city_name"""

SEED_DUPLICATE_NAMES_SQL = "WITH " + STAGING_CTE + """
SELECT d.city_name, d.city_ids,
       COALESCE(r.readings, 0) AS readings,
       COALESCE(r.readings, 0) * d.n_ids AS fact_rows
FROM (SELECT city_name, list_sort(list(city_id)) AS city_ids, COUNT(*) AS n_ids
      FROM city_seed GROUP BY city_name HAVING COUNT(*) > 1) d
LEFT JOIN (SELECT city_name, COUNT(*) AS readings FROM stg WHERE api_call_timestamp IS NOT NULL GROUP BY city_name) r
  ON r.city_name = d.city_name"""

LOAD_CITY_SEED_SQL = "SELECT city_id, city_name, country, latitude, longitude FROM city_seed"

APPROX_DISTINCT_FETCH_TIMES_SQL = """
SELECT city_name, COUNT(DISTINCT api_call_timestamp) AS approx_times FROM weather_raw
WHERE city_name IS NOT NULL AND api_call_timestamp IS NOT NULL GROUP BY city_name"""

RAW_JSON_VALUE_SEARCH_SQL = r"""
WITH docs AS (
    SELECT id, city_name, api_call_timestamp,
           CASE WHEN json_valid(api_response) THEN json_extract(api_response, '$.current') END AS cur
    FROM weather_raw
)
SELECT id, city_name, api_call_timestamp FROM docs
WHERE list_reverse(json_extract_string(cur, '$.*'))[list_position(list_reverse(json_keys(cur)), 'wind_dir')] = 'NNE'"""

RAW_JSON_PATH_MISSING_SQL = r"""
SELECT id, city_name, api_call_timestamp FROM weather_raw
WHERE api_response IS NOT NULL
  AND NOT COALESCE(json_valid(api_response) AND json_exists(api_response, '$.current.temperature'), false)"""

EXTRACT_EXTRA_FIELDS_SQL = r"""
WITH docs AS (
    SELECT id,
           CASE WHEN json_valid(api_response) THEN json_extract_string(api_response, '$.current.wind_degree') END AS t_wind_degree,
           CASE WHEN json_valid(api_response) THEN json_extract_string(api_response, '$.current.is_day') END AS is_day,
           CASE WHEN json_valid(api_response) THEN json_extract_string(api_response, '$.current.air_quality.pm2_5') END AS t_pm2_5,
           CASE WHEN json_valid(api_response) THEN json_extract_string(api_response, '$.location.utc_offset') END AS t_utc_offset
    FROM weather_raw
)
SELECT id,
       CASE WHEN regexp_full_match(t_wind_degree, '[+-]?[0-9]+') THEN TRY_CAST(t_wind_degree AS INTEGER) END AS wind_degree,
       is_day,
       CASE WHEN regexp_full_match(t_pm2_5, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_pm2_5 AS DOUBLE) END AS pm2_5,
       CASE WHEN regexp_full_match(t_utc_offset, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_utc_offset AS DOUBLE) END AS utc_offset
FROM docs"""

STRICT_CAST_VIOLATIONS_SQL = "WITH " + STAGING_CTE + r"""
SELECT id, field, value_text FROM (
    SELECT id, 'temperature' AS field, t_temperature AS value_text, 'double' AS kind FROM txt
    UNION ALL SELECT id, 'feels_like', t_feels_like, 'double' FROM txt
    UNION ALL SELECT id, 'humidity', t_humidity, 'int' FROM txt
    UNION ALL SELECT id, 'pressure', t_pressure, 'int' FROM txt
    UNION ALL SELECT id, 'wind_speed', t_wind_speed, 'double' FROM txt
    UNION ALL SELECT id, 'precipitation', t_precipitation, 'double' FROM txt
    UNION ALL SELECT id, 'cloud_cover', t_cloud_cover, 'int' FROM txt
    UNION ALL SELECT id, 'uv_index', t_uv_index, 'int' FROM txt
    UNION ALL SELECT id, 'visibility', t_visibility, 'int' FROM txt
    UNION ALL SELECT id, 'latitude', t_latitude, 'double' FROM txt
    UNION ALL SELECT id, 'longitude', t_longitude, 'double' FROM txt
)
WHERE value_text IS NOT NULL
  AND NOT CASE kind
        WHEN 'int' THEN COALESCE(regexp_full_match(value_text, '[+-]?[0-9]+') AND TRY_CAST(value_text AS INTEGER) IS NOT NULL, false)
        ELSE COALESCE(regexp_full_match(value_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(value_text AS DOUBLE) IS NOT NULL, false)
      END"""

STREAM_HOURLY_CITY_COUNTS_SQL = "WITH " + STAGING_CTE + """
SELECT city_name, date_trunc('hour', api_call_timestamp) AS window_start, COUNT(*) AS readings,
       AVG(temperature) AS avg_temp, MAX(temperature) AS max_temp
FROM stg WHERE city_name IS NOT NULL AND api_call_timestamp IS NOT NULL
GROUP BY 1, 2"""

STREAM_LATEST_READING_SQL = "WITH " + STAGING_CTE + """
SELECT city_name, id, api_call_timestamp, temperature, humidity
FROM stg WHERE city_name IS NOT NULL AND api_call_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY api_call_timestamp DESC, id DESC) = 1"""
