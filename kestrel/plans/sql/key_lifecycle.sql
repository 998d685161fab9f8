-- Registered keys with their first and last use before 2024-04-01 and their uses since revocation.
SELECT key_id, k.owner_id, created_at, min(ts) AS first_use, max(ts) AS last_use, revoked_at,
       CAST(CAST(min(ts) AS DATE) - CAST(created_at AS DATE) AS INTEGER) AS days_to_first_use, count(ts) AS uses,
       count(*) FILTER (ts >= revoked_at) AS uses_after_revocation
FROM access_keys k LEFT JOIN (FROM categorise_logs WHERE ts < TIMESTAMP '2024-04-01 00:00:00') USING (key_id)
GROUP BY key_id, k.owner_id, created_at, revoked_at
