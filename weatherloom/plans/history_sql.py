"""Reference SQL (DuckDB) for readings compared with their own past.

Independent statements of what the Spark jobs compute; tests compare each job
with its statement.
"""

from weatherloom.plans.models_sql import STAGING_CTE, STAR_CTE

TEMPERATURE_ANOMALY_SCORES_SQL = "WITH " + STAGING_CTE + """,
t AS (
    SELECT id, city_name, api_call_timestamp, temperature FROM stg
    WHERE city_name IS NOT NULL AND api_call_timestamp IS NOT NULL AND temperature IS NOT NULL
),
b AS (
    SELECT a.id, a.city_name, a.api_call_timestamp, a.temperature, COUNT(p.id) AS baseline_readings,
           AVG(p.temperature) AS baseline_mean,
           CASE WHEN MIN(p.temperature) = MAX(p.temperature) AND COUNT(p.id) > 1 THEN 0.0
                ELSE STDDEV_SAMP(p.temperature) END AS baseline_stddev
    FROM t a LEFT JOIN t p ON p.city_name = a.city_name AND p.api_call_timestamp < a.api_call_timestamp
                          AND p.api_call_timestamp >= a.api_call_timestamp - INTERVAL 168 HOUR
    GROUP BY ALL
)
SELECT *, CASE WHEN baseline_stddev > 0 THEN (temperature - baseline_mean) / baseline_stddev END AS score FROM b"""

STALE_PERIODS_SQL = """
WITH runs AS (
    SELECT DISTINCT city_name, api_call_timestamp AS last_run FROM weather_raw
    WHERE city_name IN (SELECT city_name FROM city_seed) AND api_call_timestamp <= TIMESTAMP '2024-03-31 00:00:00'
),
n AS (SELECT *, LEAD(last_run) OVER (PARTITION BY city_name ORDER BY last_run) AS next_run FROM runs),
p AS (
    SELECT city_name, last_run, last_run + INTERVAL 2 HOUR AS stale_from,
           COALESCE(next_run, TIMESTAMP '2024-03-31 00:00:00') AS stale_until, next_run IS NOT NULL AS ended FROM n
)
SELECT city_name, last_run, stale_from, stale_until, epoch_us(stale_until - stale_from) / 3.6e9 AS stale_hours, ended
FROM p WHERE stale_until > stale_from"""

CITY_DASHBOARD_SQL = "WITH " + STAR_CTE + """,
r AS (SELECT * FROM stg WHERE api_call_timestamp IS NOT NULL AND city_name IS NOT NULL),
latest AS (SELECT * FROM r QUALIFY ROW_NUMBER() OVER (PARTITION BY city_name ORDER BY api_call_timestamp DESC, id DESC) = 1),
compared AS (
    SELECT r.city_name, r.api_call_timestamp, r.temperature
    FROM r JOIN latest l ON r.city_name = l.city_name AND r.api_call_timestamp <= l.api_call_timestamp - INTERVAL 24 HOUR
    WHERE r.temperature IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY r.city_name ORDER BY r.api_call_timestamp DESC, r.id DESC) = 1
),
day AS (
    SELECT city_name, CAST(ROUND(CAST(AVG(temperature) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_temp_24h,
           MIN(temperature) AS min_temp_24h, MAX(temperature) AS max_temp_24h, COUNT(*) AS readings_24h
    FROM r WHERE api_call_timestamp >= TIMESTAMP '2024-03-30 00:00:00' GROUP BY city_name
)
SELECT c.city_id, c.city_name, c.country, c.latitude, c.longitude, l.api_call_timestamp AS observed_at,
       l.temperature, l.humidity, l.weather_description, p.api_call_timestamp AS compared_at,
       l.temperature - p.temperature AS temp_change, d.avg_temp_24h, d.min_temp_24h, d.max_temp_24h,
       COALESCE(d.readings_24h, 0) AS readings_24h,
       CASE WHEN l.api_call_timestamp IS NULL THEN 'no data'
            WHEN TIMESTAMP '2024-03-31 00:00:00' - l.api_call_timestamp < INTERVAL 2 HOUR THEN 'fresh'
            ELSE 'stale' END AS status
FROM dim_cities c
LEFT JOIN latest l ON l.city_name = c.city_name
LEFT JOIN compared p ON p.city_name = c.city_name
LEFT JOIN day d ON d.city_name = c.city_name"""

RESTATED_DAILY_REPORTS_SQL = "WITH " + STAR_CTE + """,
d AS (
    SELECT *, CAST("timestamp" AS DATE) AS reading_date,
           COALESCE(ingestion_timestamp < date_trunc('day', "timestamp") + INTERVAL 1 DAY, false) AS in_time
    FROM readings
)
SELECT city_name, reading_date, COUNT(*) FILTER (in_time) AS first_readings, COUNT(*) AS final_readings,
       CAST(ROUND(CAST(AVG(temperature) FILTER (in_time) AS DECIMAL(38,10)), 2) AS DOUBLE) AS first_avg_temp,
       CAST(ROUND(CAST(AVG(temperature) AS DECIMAL(38,10)), 2) AS DOUBLE) AS final_avg_temp,
       MAX(temperature) FILTER (in_time) AS first_max_temp, MAX(temperature) AS final_max_temp
FROM d GROUP BY city_name, reading_date HAVING COUNT(*) > COUNT(*) FILTER (in_time)"""

ATTRIBUTE_REPEATED_CITIES_SQL = "WITH " + STAGING_CTE + """,
pairs AS (
    SELECT w.id, w.city_name, c.city_id, COUNT(*) OVER (PARTITION BY w.id) AS listed,
           CASE WHEN w.latitude BETWEEN -90 AND 90 AND w.longitude BETWEEN -180 AND 180
                 AND c.latitude BETWEEN -90 AND 90 AND c.longitude BETWEEN -180 AND 180
                THEN 6371 * ACOS(GREATEST(-1, LEAST(1, SIN(RADIANS(w.latitude)) * SIN(RADIANS(c.latitude))
                     + COS(RADIANS(w.latitude)) * COS(RADIANS(c.latitude)) * COS(RADIANS(w.longitude - c.longitude))))) END AS km
    FROM stg w JOIN city_seed c ON c.city_name = w.city_name
),
best AS (SELECT * FROM pairs QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY ROUND(km, 3) NULLS LAST, city_id) = 1)
SELECT id, city_name, CASE WHEN listed = 1 OR km IS NOT NULL THEN city_id END AS city_id, km AS distance_km FROM best"""
