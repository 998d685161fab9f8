-- Requests per owner (of the key where the request has none), stored day and kind.
SELECT coalesce(r.owner_id, keys.owner_id) AS owner_id, CAST(ts AS DATE) AS dt, access_kind, count(*) AS count
FROM categorise_logs r LEFT JOIN build_key_mapping AS keys USING (key_id)
WHERE access_kind <> 'other'
GROUP BY ALL
