-- Handling times per day and access kind. A quantile is the smallest value that at least its share of the measured values do not exceed.
WITH timed AS (
    SELECT CAST(l.ts AS DATE) AS dt, c.access_kind,
           CASE WHEN regexp_full_match(l.elapsed, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(l.elapsed AS DOUBLE) END AS ms
    FROM http_logs l JOIN classify_paths_pattern c ON l.path IS NOT DISTINCT FROM c.path
),
ranked AS (
    SELECT *, count(ms) OVER (PARTITION BY dt, access_kind ORDER BY ms NULLS LAST RANGE UNBOUNDED PRECEDING) AS upto,
           count(ms) OVER (PARTITION BY dt, access_kind) AS measured
    FROM timed
)
SELECT dt, access_kind, count(*) AS requests, any_value(measured) AS measured,
       min(ms) FILTER (upto * 100 >= measured * 50) AS median_ms, min(ms) FILTER (upto * 100 >= measured * 95) AS p95_ms, max(ms) AS max_ms
FROM ranked GROUP BY dt, access_kind
