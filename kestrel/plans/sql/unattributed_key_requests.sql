-- Market-data requests per New York day and kind, and those whose key was never seen with a real owner.
WITH requests AS (
    SELECT CAST(timezone('America/New_York', timezone('UTC', ts)) AS DATE) AS dt, access_kind, key_id,
           key_id NOT IN (SELECT key_id FROM build_key_mapping WHERE length(owner_id) > 0) AS unknown
    FROM categorise_logs
    WHERE access_kind IN ('polygon', 'data') AND length(key_id) > 0
)
SELECT dt, access_kind, count(*) AS requests, count_if(unknown) AS unattributed, count(DISTINCT key_id) FILTER (unknown) AS keys
FROM requests
GROUP BY ALL
