-- Per API key: first and last request, requests, real owners, kinds.
SELECT key_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS requests,
       count(DISTINCT nullif(owner_id, '')) AS owners, list_sort(list(DISTINCT access_kind)) AS kinds
FROM categorise_logs
WHERE length(key_id) > 0
GROUP BY key_id
