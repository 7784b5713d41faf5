"""Reference SQL (DuckDB) for staging, the star schema and the reports.

Independent statements of what the Spark jobs compute, run over the same
stored tables registered as views under their names.  Tests compare each job
with its statement.  Repeated JSON keys keep their last value: the keys and
values of an object are listed, reversed, and the first match is taken.
"""

# Staging as a chain of common table expressions ending in ``stg``.
STAGING_CTE = r"""
raw_docs AS (
    SELECT id, city_name, api_call_timestamp, ingestion_timestamp,
           CASE WHEN json_valid(api_response) THEN json_extract(api_response, '$.current') END AS cur,
           CASE WHEN json_valid(api_response) THEN json_extract(api_response, '$.location') END AS loc
    FROM weather_raw
),
kv AS (
    SELECT *,
           list_reverse(json_keys(cur)) AS ck,
           list_reverse(json_extract_string(cur, '$.*')) AS cv,
           list_reverse(json_extract(cur, '$.*')) AS cj,
           list_reverse(json_keys(loc)) AS lk,
           list_reverse(json_extract_string(loc, '$.*')) AS lv
    FROM raw_docs
),
txt AS (
    SELECT id, city_name, api_call_timestamp, ingestion_timestamp,
           cv[list_position(ck, 'temperature')] AS t_temperature,
           cv[list_position(ck, 'feelslike')] AS t_feels_like,
           cv[list_position(ck, 'humidity')] AS t_humidity,
           cv[list_position(ck, 'pressure')] AS t_pressure,
           cv[list_position(ck, 'wind_speed')] AS t_wind_speed,
           cv[list_position(ck, 'wind_dir')] AS t_wind_direction,
           cv[list_position(ck, 'precip')] AS t_precipitation,
           cv[list_position(ck, 'cloudcover')] AS t_cloud_cover,
           cv[list_position(ck, 'uv_index')] AS t_uv_index,
           cv[list_position(ck, 'visibility')] AS t_visibility,
           cj[list_position(ck, 'weather_descriptions')] AS j_descriptions,
           lv[list_position(lk, 'country')] AS t_country,
           lv[list_position(lk, 'region')] AS t_region,
           lv[list_position(lk, 'lat')] AS t_latitude,
           lv[list_position(lk, 'lon')] AS t_longitude
    FROM kv
),
stg AS (
    SELECT id, city_name, api_call_timestamp, ingestion_timestamp,
           CASE WHEN regexp_full_match(t_temperature, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_temperature AS DOUBLE) END AS temperature,
           CASE WHEN regexp_full_match(t_feels_like, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_feels_like AS DOUBLE) END AS feels_like,
           CASE WHEN regexp_full_match(t_humidity, '[+-]?[0-9]+') THEN TRY_CAST(t_humidity AS INTEGER) END AS humidity,
           CASE WHEN regexp_full_match(t_pressure, '[+-]?[0-9]+') THEN TRY_CAST(t_pressure AS INTEGER) END AS pressure,
           CASE WHEN regexp_full_match(t_wind_speed, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_wind_speed AS DOUBLE) END AS wind_speed,
           t_wind_direction AS wind_direction,
           CASE WHEN regexp_full_match(t_precipitation, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_precipitation AS DOUBLE) END AS precipitation,
           CASE WHEN regexp_full_match(t_cloud_cover, '[+-]?[0-9]+') THEN TRY_CAST(t_cloud_cover AS INTEGER) END AS cloud_cover,
           CASE WHEN regexp_full_match(t_uv_index, '[+-]?[0-9]+') THEN TRY_CAST(t_uv_index AS INTEGER) END AS uv_index,
           CASE WHEN regexp_full_match(t_visibility, '[+-]?[0-9]+') THEN TRY_CAST(t_visibility AS INTEGER) END AS visibility,
           json_extract_string(j_descriptions, '$[0]') AS weather_description,
           t_country AS country,
           t_region AS region,
           CASE WHEN regexp_full_match(t_latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_latitude AS DOUBLE) END AS latitude,
           CASE WHEN regexp_full_match(t_longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_longitude AS DOUBLE) END AS longitude
    FROM txt
)"""

# The star schema on top of staging, as the models declare it (joins included).
STAR_CTE = STAGING_CTE + r""",
dim_cities AS (
    SELECT c.city_id, c.city_name, c.country, c.latitude, c.longitude
    FROM city_seed c
    WHERE c.city_name IN (SELECT city_name FROM stg WHERE city_name IS NOT NULL)
),
dim_time AS (
    SELECT md5(CAST(ts AS VARCHAR)) AS time_id,
           ts AS "timestamp",
           CAST(hour(ts) AS INTEGER) AS hour,
           CAST(day(ts) AS INTEGER) AS day,
           CAST(month(ts) AS INTEGER) AS month,
           CAST(year(ts) AS INTEGER) AS year,
           CAST(dayofweek(ts) AS INTEGER) AS day_of_week,
           COALESCE(dayofweek(ts) IN (0, 6), false) AS is_weekend,
           rpad(strftime(ts, '%B'), 9, ' ') AS month_name,
           rpad(strftime(ts, '%A'), 9, ' ') AS day_name
    FROM (SELECT DISTINCT api_call_timestamp AS ts FROM stg)
),
fact_weather AS (
    SELECT md5(CAST(w.id AS VARCHAR) || CAST(w.api_call_timestamp AS VARCHAR)) AS weather_id,
           c.city_id, t.time_id,
           w.temperature, w.feels_like, w.humidity, w.pressure, w.wind_speed, w.wind_direction,
           w.precipitation, w.cloud_cover, w.uv_index, w.visibility, w.weather_description,
           w.ingestion_timestamp
    FROM stg w
    JOIN dim_cities c ON w.city_name = c.city_name
    JOIN dim_time t ON w.api_call_timestamp = t."timestamp"
),
readings AS (
    SELECT f.*, c.city_name, c.country, t."timestamp", t.hour, t.day_of_week, t.is_weekend, t.year, t.month, t.month_name
    FROM fact_weather f
    JOIN dim_cities c ON f.city_id = c.city_id
    JOIN dim_time t ON f.time_id = t.time_id
)"""

STG_WEATHER_SQL = "WITH " + STAGING_CTE + "\nSELECT * FROM stg"

DIM_CITIES_SQL = "WITH " + STAR_CTE + "\nSELECT * FROM dim_cities"

DIM_TIME_SQL = "WITH " + STAR_CTE + "\nSELECT * FROM dim_time"

FACT_WEATHER_SQL = "WITH " + STAR_CTE + "\nSELECT * FROM fact_weather"

_ROUNDED_AVG = "CAST(ROUND(CAST(AVG(temperature) AS DECIMAL(38,10)), 2) AS DOUBLE)"


def _trailing_report(hours: int, avg_name: str) -> str:
    return (
        "WITH "
        + STAR_CTE
        + f"""
SELECT city_name, {_ROUNDED_AVG} AS {avg_name}, MAX(temperature) AS max_temp,
       MIN(temperature) AS min_temp, COUNT(*) AS readings
FROM readings
WHERE "timestamp" >= TIMESTAMP '2024-03-31 00:00:00' - INTERVAL {hours} HOUR
GROUP BY city_name
ORDER BY {avg_name} DESC NULLS FIRST, city_name"""
    )


CITY_REPORT_24H_SQL = _trailing_report(24, "avg_temp_24h")

CITY_REPORT_7D_SQL = _trailing_report(168, "avg_temp_7d")

DAILY_CITY_REPORT_SQL = "WITH " + STAR_CTE + f"""
SELECT city_name, CAST("timestamp" AS DATE) AS reading_date, {_ROUNDED_AVG} AS avg_temp,
       MAX(temperature) AS max_temp, MIN(temperature) AS min_temp, COUNT(*) AS readings
FROM readings GROUP BY 1, 2"""

CITY_READING_STATS_SQL = "WITH " + STAR_CTE + """
SELECT city_name, COUNT(*) AS readings, COUNT(temperature) AS temp_readings, AVG(temperature) AS avg_temp,
       MIN(temperature) AS min_temp, MAX(temperature) AS max_temp,
       MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen
FROM readings GROUP BY city_name"""

MONTHLY_CITY_SUMMARY_SQL = "WITH " + STAR_CTE + f"""
SELECT city_name, year, month, month_name, COUNT(*) AS readings, {_ROUNDED_AVG} AS avg_temp
FROM readings GROUP BY city_name, year, month, month_name"""

WEEKEND_WEEKDAY_TEMPERATURE_SQL = "WITH " + STAR_CTE + f"""
SELECT city_name, is_weekend, COUNT(*) AS readings, {_ROUNDED_AVG} AS avg_temp
FROM readings GROUP BY city_name, is_weekend"""

BUSIEST_CITIES_SQL = "WITH " + STAR_CTE + """
SELECT CAST(row_number() OVER (ORDER BY readings DESC, city_name) AS INTEGER) AS city_rank, city_name, readings
FROM (SELECT c.city_name, COUNT(*) AS readings
      FROM fact_weather f JOIN dim_cities c ON f.city_id = c.city_id GROUP BY c.city_name)
ORDER BY city_rank LIMIT 10"""

DESCRIPTION_COUNTS_SQL = "WITH " + STAR_CTE + """
SELECT weather_description, COUNT(*) AS readings, COUNT(DISTINCT city_id) AS cities
FROM fact_weather GROUP BY weather_description"""

READINGS_ENRICHED_SQL = "WITH " + STAR_CTE + """
SELECT weather_id, city_id, city_name, country, "timestamp", hour, day_of_week, is_weekend, temperature, humidity
FROM readings"""

READINGS_LAST_24H_SQL = "WITH " + STAGING_CTE + """
SELECT id, city_name, api_call_timestamp, temperature
FROM stg WHERE api_call_timestamp >= TIMESTAMP '2024-03-30 00:00:00'"""

HOURLY_REPORT_SERIES_SQL = "WITH " + STAR_CTE + f""",
instants AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-01-02 00:00:00', TIMESTAMP '2024-03-31 00:00:00', INTERVAL 1 HOUR)) AS as_of
)
SELECT i.as_of, r.city_name, {_ROUNDED_AVG} AS avg_temp_24h, MAX(temperature) AS max_temp,
       MIN(temperature) AS min_temp, COUNT(*) AS readings
FROM instants i JOIN readings r
  ON r."timestamp" >= i.as_of - INTERVAL 24 HOUR AND r."timestamp" < i.as_of
GROUP BY i.as_of, r.city_name"""

CHECK_NOT_NULL_SQL = "WITH " + STAGING_CTE + """
SELECT column_name, null_rows, null_rows = 0 AS passed FROM (
    UNPIVOT (
        SELECT count(*) FILTER (WHERE id IS NULL) AS id,
               count(*) FILTER (WHERE city_name IS NULL) AS city_name,
               count(*) FILTER (WHERE api_call_timestamp IS NULL) AS api_call_timestamp,
               count(*) FILTER (WHERE ingestion_timestamp IS NULL) AS ingestion_timestamp,
               count(*) FILTER (WHERE temperature IS NULL) AS temperature,
               count(*) FILTER (WHERE feels_like IS NULL) AS feels_like,
               count(*) FILTER (WHERE humidity IS NULL) AS humidity,
               count(*) FILTER (WHERE pressure IS NULL) AS pressure,
               count(*) FILTER (WHERE wind_speed IS NULL) AS wind_speed,
               count(*) FILTER (WHERE wind_direction IS NULL) AS wind_direction,
               count(*) FILTER (WHERE precipitation IS NULL) AS precipitation,
               count(*) FILTER (WHERE cloud_cover IS NULL) AS cloud_cover,
               count(*) FILTER (WHERE uv_index IS NULL) AS uv_index,
               count(*) FILTER (WHERE visibility IS NULL) AS visibility,
               count(*) FILTER (WHERE weather_description IS NULL) AS weather_description,
               count(*) FILTER (WHERE country IS NULL) AS country,
               count(*) FILTER (WHERE region IS NULL) AS region,
               count(*) FILTER (WHERE latitude IS NULL) AS latitude,
               count(*) FILTER (WHERE longitude IS NULL) AS longitude
        FROM stg
    ) ON COLUMNS(*) INTO NAME column_name VALUE null_rows
)"""

CHECK_UNIQUE_SQL = "WITH " + STAR_CTE + """
SELECT weather_id, COUNT(*) AS n_records FROM fact_weather
WHERE weather_id IS NOT NULL GROUP BY weather_id HAVING COUNT(*) > 1"""

CHECK_RELATIONSHIPS_SQL = "WITH " + STAR_CTE + """
SELECT weather_id, city_id, time_id, 'city_id' AS checked_column FROM fact_weather f
WHERE city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_cities d WHERE d.city_id = f.city_id)
UNION ALL
SELECT weather_id, city_id, time_id, 'time_id' AS checked_column FROM fact_weather f
WHERE time_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_time d WHERE d.time_id = f.time_id)"""

WAREHOUSE_SMOKE_CHECK_SQL = "WITH " + STAR_CTE + """,
report AS (
    SELECT city_name FROM readings WHERE "timestamp" >= TIMESTAMP '2024-03-30 00:00:00' GROUP BY city_name
),
counts AS (
    SELECT 'stg_weather' AS relation, (SELECT COUNT(*) FROM stg) AS row_count
    UNION ALL SELECT 'dim_cities', (SELECT COUNT(*) FROM dim_cities)
    UNION ALL SELECT 'dim_time', (SELECT COUNT(*) FROM dim_time)
    UNION ALL SELECT 'fact_weather', (SELECT COUNT(*) FROM fact_weather)
    UNION ALL SELECT 'city_report_24h', (SELECT COUNT(*) FROM report)
)
SELECT relation, row_count, row_count > 0 AS has_rows FROM counts"""

QUALITY_SUITE_SQL = "WITH " + STAR_CTE + """,
checks AS (
    SELECT 'stg_weather' AS model, 'id' AS column_name, 'unique' AS rule,
           (SELECT COUNT(*) FROM (SELECT id FROM stg WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS failures
    UNION ALL SELECT 'stg_weather', 'id', 'not_null', (SELECT COUNT(*) FROM stg WHERE id IS NULL)
    UNION ALL SELECT 'stg_weather', 'city_name', 'not_null', (SELECT COUNT(*) FROM stg WHERE city_name IS NULL)
    UNION ALL SELECT 'stg_weather', 'temperature', 'not_null', (SELECT COUNT(*) FROM stg WHERE temperature IS NULL)
    UNION ALL SELECT 'stg_weather', 'humidity', 'not_null', (SELECT COUNT(*) FROM stg WHERE humidity IS NULL)
    UNION ALL SELECT 'stg_weather', 'api_call_timestamp', 'not_null', (SELECT COUNT(*) FROM stg WHERE api_call_timestamp IS NULL)
    UNION ALL SELECT 'dim_cities', 'city_id', 'unique',
           (SELECT COUNT(*) FROM (SELECT city_id FROM dim_cities WHERE city_id IS NOT NULL GROUP BY city_id HAVING COUNT(*) > 1))
    UNION ALL SELECT 'dim_cities', 'city_id', 'not_null', (SELECT COUNT(*) FROM dim_cities WHERE city_id IS NULL)
    UNION ALL SELECT 'dim_cities', 'city_name', 'not_null', (SELECT COUNT(*) FROM dim_cities WHERE city_name IS NULL)
    UNION ALL SELECT 'dim_time', 'time_id', 'unique',
           (SELECT COUNT(*) FROM (SELECT time_id FROM dim_time WHERE time_id IS NOT NULL GROUP BY time_id HAVING COUNT(*) > 1))
    UNION ALL SELECT 'dim_time', 'time_id', 'not_null', (SELECT COUNT(*) FROM dim_time WHERE time_id IS NULL)
    UNION ALL SELECT 'fact_weather', 'weather_id', 'unique',
           (SELECT COUNT(*) FROM (SELECT weather_id FROM fact_weather WHERE weather_id IS NOT NULL GROUP BY weather_id HAVING COUNT(*) > 1))
    UNION ALL SELECT 'fact_weather', 'weather_id', 'not_null', (SELECT COUNT(*) FROM fact_weather WHERE weather_id IS NULL)
    UNION ALL SELECT 'fact_weather', 'city_id', 'not_null', (SELECT COUNT(*) FROM fact_weather WHERE city_id IS NULL)
    UNION ALL SELECT 'fact_weather', 'city_id', 'relationships',
           (SELECT COUNT(*) FROM fact_weather f WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM dim_cities WHERE city_id IS NOT NULL))
    UNION ALL SELECT 'fact_weather', 'time_id', 'not_null', (SELECT COUNT(*) FROM fact_weather WHERE time_id IS NULL)
    UNION ALL SELECT 'fact_weather', 'time_id', 'relationships',
           (SELECT COUNT(*) FROM fact_weather f WHERE time_id IS NOT NULL AND time_id NOT IN (SELECT time_id FROM dim_time WHERE time_id IS NOT NULL))
    UNION ALL SELECT 'fact_weather', 'temperature', 'not_null', (SELECT COUNT(*) FROM fact_weather WHERE temperature IS NULL)
    UNION ALL SELECT 'fact_weather', 'humidity', 'not_null', (SELECT COUNT(*) FROM fact_weather WHERE humidity IS NULL)
)
SELECT c.model, c.column_name, c.rule, c.failures, c.failures = 0 AS passed
FROM checks c
JOIN quality_rules q ON q.model = c.model AND q.column_name = c.column_name AND q.rule = c.rule
WHERE q.enabled"""
