-- Requests per New York day, owner as made, and kind.
SELECT CAST(timezone('America/New_York', timezone('UTC', ts)) AS DATE) AS dt, owner_id, access_kind, count(*) AS count
FROM categorise_logs
GROUP BY ALL
