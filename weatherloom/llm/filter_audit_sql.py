"""Reference SQL (DuckDB) for the audit of five text filters over all their orders."""

FILTER_AUDIT_SQL = r"""
WITH w AS (
    SELECT doc_id, COALESCE(source, '') AS part, COALESCE(text, '') AS text,
           regexp_extract_all(COALESCE(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
first AS (SELECT text, MIN(doc_id) AS first FROM w GROUP BY text),
f AS (
    SELECT w.part, COALESCE(l.quality = 1, false) AS good, COALESCE(l.toxic = 1, false) AS toxic,
           CASE WHEN len(words) < 50 THEN 'A' ELSE '' END
        || CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END
        || CASE WHEN 100 * length(regexp_replace(w.text, '[^A-Z]', '', 'g')) > 5 * length(w.text) THEN 'C' ELSE '' END
        || CASE WHEN regexp_matches(w.text, '[#$%&*|]') THEN 'D' ELSE '' END
        || CASE WHEN first.first < w.doc_id THEN 'E' ELSE '' END AS failed
    FROM w JOIN first USING (text) LEFT JOIN labels l USING (doc_id)
),
sets AS (
    SELECT part, failed, COUNT(*) AS n, COUNT(*) FILTER (good) AS good, COUNT(*) FILTER (toxic) AS toxic
    FROM f GROUP BY part, failed
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS c),
orders AS (
    SELECT a.c || b.c || c.c || d.c || e.c AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.c, b.c, c.c, d.c, e.c])) = 5
),
steps AS (
    SELECT filter_order, CAST(step AS INTEGER) AS step, substr(filter_order, step, 1) AS own, left(filter_order, step - 1) AS before
    FROM orders, (SELECT unnest(range(1, 6)) AS step)
),
replayed AS (
    SELECT part, filter_order, step, own, n, good, toxic, failed, contains(failed, own) AS fails,
           len(list_intersect(string_split(before, ''), string_split(failed, ''))) > 0 AND before <> '' AND failed <> '' AS gone
    FROM sets, steps
),
result AS (
    SELECT part, filter_order, step, own,
           COALESCE(SUM(n) FILTER (NOT gone AND NOT fails), 0) AS kept,
           COALESCE(SUM(n) FILTER (NOT gone AND fails), 0) AS removed,
           COALESCE(SUM(n) FILTER (gone AND fails), 0) AS redundant,
           COALESCE(SUM(n) FILTER (failed = own), 0) AS unique_fails,
           COALESCE(SUM(good) FILTER (NOT gone AND fails), 0) AS good_lost,
           COALESCE(SUM(toxic) FILTER (NOT gone AND fails), 0) AS toxic_lost
    FROM replayed GROUP BY part, filter_order, step, own
)
SELECT part, filter_order, step, CAST(kept AS BIGINT) AS kept, CAST(removed AS BIGINT) AS removed,
       CAST(redundant AS BIGINT) AS redundant, CAST(unique_fails AS BIGINT) AS unique_fails,
       CAST(good_lost AS BIGINT) AS good_lost, CAST(toxic_lost AS BIGINT) AS toxic_lost,
       CAST(SUM(removed) OVER (PARTITION BY part, own) AS BIGINT) AS shapley
FROM result"""
