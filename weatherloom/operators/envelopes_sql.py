"""Reference SQL (DuckDB) for hand-off lines: metadata, defaults, validation, keys."""

LIFTED_CTE = r"""
lifted AS (
    SELECT batch_file, line_no, line, landed_at,
           COALESCE(json_valid(line) AND json_type(line, '$._metadata') = 'OBJECT', false) AS has_metadata,
           CASE WHEN json_valid(line) THEN json_extract_string(line, '$._metadata.city_name') END AS meta_city,
           CASE WHEN json_valid(line) THEN json_extract_string(line, '$._metadata.api_call_timestamp') END AS meta_fetched,
           CASE WHEN json_valid(line) THEN json_extract_string(line, '$._metadata.ingestion_timestamp') END AS meta_ingested,
           CASE WHEN json_valid(line) THEN json_extract_string(line, '$._metadata.status_code') END AS meta_status,
           COALESCE(json_valid(line) AND json_exists(line, '$._metadata.ingestion_timestamp'), false) AS has_ingestion_key
    FROM weather_envelopes
),
raw_rows AS (
    SELECT batch_file, line_no, line, landed_at, has_metadata, has_ingestion_key,
           CASE WHEN has_metadata THEN meta_city END AS city_name,
           CASE WHEN has_metadata AND regexp_full_match(meta_fetched, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                THEN TRY_CAST(meta_fetched AS TIMESTAMP) END AS api_call_timestamp,
           CASE WHEN has_metadata AND regexp_full_match(meta_ingested, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                THEN TRY_CAST(meta_ingested AS TIMESTAMP) END AS ingestion_timestamp,
           CASE WHEN has_metadata THEN TRY_CAST(meta_status AS INTEGER) END AS status_code
    FROM lifted
)"""

ENVELOPE_TO_RAW_ROWS_SQL = "WITH " + LIFTED_CTE + """
SELECT batch_file, line_no, has_metadata, city_name, api_call_timestamp, ingestion_timestamp, status_code FROM raw_rows"""

APPLY_COLUMN_DEFAULTS_SQL = "WITH " + LIFTED_CTE + """
SELECT batch_file, line_no,
       CASE WHEN has_ingestion_key THEN ingestion_timestamp ELSE landed_at END AS ingestion_timestamp,
       'weatherstack' AS source,
       NOT has_ingestion_key AS defaulted
FROM raw_rows"""

VALIDATE_ENVELOPE_BATCHES_SQL = "WITH " + LIFTED_CTE + """,
checks AS (
    SELECT batch_file,
           NOT has_metadata AS missing_metadata,
           has_metadata AND city_name IS NULL AS null_city,
           has_metadata AND COALESCE(length(city_name) > 100, false) AS long_city,
           has_metadata AND api_call_timestamp IS NULL AS bad_timestamp
    FROM raw_rows
)
SELECT batch_file, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE missing_metadata) AS missing_metadata,
       COUNT(*) FILTER (WHERE null_city) AS null_city,
       COUNT(*) FILTER (WHERE long_city) AS long_city,
       COUNT(*) FILTER (WHERE bad_timestamp) AS bad_timestamp,
       COUNT(*) FILTER (WHERE missing_metadata OR null_city OR long_city OR bad_timestamp) = 0 AS passed
FROM checks GROUP BY batch_file"""

UNSTORED_ENVELOPE_KEYS_SQL = "WITH " + LIFTED_CTE + """,
keyed AS (SELECT * FROM raw_rows WHERE city_name IS NOT NULL AND api_call_timestamp IS NOT NULL),
fresh AS (
    SELECT k.* FROM keyed k
    WHERE NOT EXISTS (SELECT 1 FROM weather_raw r
                      WHERE r.city_name = k.city_name AND r.api_call_timestamp = k.api_call_timestamp)
)
SELECT city_name, api_call_timestamp,
       arg_min(batch_file, (landed_at, batch_file, line_no)) AS first_file,
       arg_min(line_no, (landed_at, batch_file, line_no)) AS first_line,
       COUNT(*) AS copies
FROM fresh GROUP BY city_name, api_call_timestamp"""

# The rows a load of the hand-off files stores, without ids.
ENVELOPE_LOAD_ROWS_SQL = "WITH " + LIFTED_CTE + """,
file_status AS (
    SELECT batch_file,
           bool_and(has_metadata AND city_name IS NOT NULL AND COALESCE(length(city_name) <= 100, false)
                    AND api_call_timestamp IS NOT NULL) AS passed
    FROM raw_rows GROUP BY batch_file
),
valid AS (SELECT r.* FROM raw_rows r JOIN file_status f USING (batch_file) WHERE f.passed),
fresh AS (
    SELECT v.* FROM valid v
    WHERE NOT EXISTS (SELECT 1 FROM weather_raw r
                      WHERE r.city_name = v.city_name AND r.api_call_timestamp = v.api_call_timestamp)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city_name, api_call_timestamp ORDER BY landed_at, batch_file, line_no) AS rn
    FROM fresh
)
SELECT batch_file, line_no, city_name, line AS api_response,
       CASE WHEN has_ingestion_key THEN ingestion_timestamp ELSE landed_at END AS ingestion_timestamp,
       api_call_timestamp, 'weatherstack' AS source, CAST(api_call_timestamp AS DATE) AS fetch_date
FROM ranked WHERE rn = 1"""
