-- API keys used by more than one real owner on a New York day.
SELECT CAST(timezone('America/New_York', timezone('UTC', ts)) AS DATE) AS dt, key_id, list_sort(list(DISTINCT owner_id)) AS owners, count(*) AS requests
FROM categorise_logs
WHERE length(key_id) > 0 AND length(owner_id) > 0
GROUP BY ALL
HAVING len(owners) > 1
