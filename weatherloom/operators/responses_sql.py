"""Reference SQL (DuckDB) for screening the fetch log.

DuckDB's JSON validity test accepts a few non-standard spellings (NaN), so
these statements agree with the Spark jobs on logs whose bodies are either
standard JSON or clearly broken (truncated text, HTML pages).
"""

CLASSIFIED_CTE = r"""
log AS (SELECT DISTINCT * FROM weather_responses),
classified AS (
    SELECT response_id, run_id, requested_city, attempt, status_code, fetched_at, body,
           CASE WHEN status_code IS NULL THEN 'transport_error'
                WHEN status_code >= 400 THEN 'http_error'
                WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
                WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
                WHEN list_contains(json_keys(body), 'error') THEN 'api_error'
                ELSE 'accepted' END AS outcome
    FROM log
),
reasoned AS (
    SELECT *,
           CASE WHEN outcome IN ('transport_error', 'http_error')
                     THEN regexp_replace(error_text, 'access_key=[^&\s)]*', 'access_key=REDACTED', 'g')
                WHEN outcome = 'api_error' THEN json_extract_string(body, '$.error.info')
                WHEN outcome = 'malformed' THEN 'malformed JSON'
                WHEN outcome = 'not_object' THEN 'not a JSON object' END AS reason
    FROM (SELECT c.*, l.error AS error_text FROM classified c
          JOIN (SELECT DISTINCT response_id, error FROM log) l USING (response_id))
)"""

CLASSIFY_RESPONSES_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT response_id, run_id, requested_city, attempt, status_code, fetched_at, outcome, reason FROM reasoned"""

REJECTED_RESPONSES_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT response_id, run_id, requested_city, attempt, fetched_at, outcome, reason
FROM reasoned WHERE outcome <> 'accepted'"""

API_ERROR_SUMMARY_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT CAST(fetched_at AS DATE) AS fetch_date, outcome, COUNT(*) AS attempts, COUNT(DISTINCT requested_city) AS cities
FROM reasoned GROUP BY 1, 2"""

RETRY_OUTCOMES_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT run_id, requested_city, COUNT(*) AS attempts,
       arg_max(outcome, (attempt, fetched_at, response_id)) AS last_outcome,
       bool_or(outcome = 'accepted') AS succeeded
FROM reasoned GROUP BY run_id, requested_city"""

STREAM_RESPONSE_OUTCOMES_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT outcome, COUNT(*) AS attempts, MAX(fetched_at) AS last_fetched_at FROM reasoned GROUP BY outcome"""

RESPONSE_SUMMARY_SQL = "WITH " + CLASSIFIED_CTE + r""",
accepted AS (
    SELECT response_id, body, json_extract(body, '$.current') AS cur FROM reasoned WHERE outcome = 'accepted'
),
kv AS (
    SELECT response_id, body,
           list_reverse(json_keys(cur)) AS ck,
           list_reverse(json_extract_string(cur, '$.*')) AS cv,
           list_reverse(json_extract(cur, '$.*')) AS cj
    FROM accepted
),
txt AS (
    SELECT response_id, json_extract_string(body, '$.location.name') AS api_city,
           cv[list_position(ck, 'temperature')] AS t_temperature,
           cv[list_position(ck, 'humidity')] AS t_humidity,
           cj[list_position(ck, 'weather_descriptions')] AS j_descriptions
    FROM kv
)
SELECT response_id, api_city,
       CASE WHEN regexp_full_match(t_temperature, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_temperature AS DOUBLE) END AS temperature,
       CASE WHEN regexp_full_match(t_humidity, '[+-]?[0-9]+') THEN TRY_CAST(t_humidity AS INTEGER) END AS humidity,
       CASE WHEN json_array_length(j_descriptions) > 0 THEN json_extract_string(j_descriptions, '$[0]') ELSE 'N/A' END AS description
FROM txt"""
