-- Market-data requests per New York day, owner of the key, and kind: a request counts for each owner its key was seen with.
SELECT CAST(timezone('America/New_York', timezone('UTC', ts)) AS DATE) AS dt, keys.owner_id, access_kind, count(*) AS count
FROM categorise_logs JOIN build_key_mapping AS keys USING (key_id)
WHERE access_kind IN ('polygon', 'data')
GROUP BY ALL
