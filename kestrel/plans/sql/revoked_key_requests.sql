-- Requests made with a key at or after its revocation.
SELECT ts, path, r.owner_id, key_id, access_kind, revoked_at, k.owner_id AS key_owner
FROM categorise_logs r JOIN access_keys k USING (key_id)
WHERE ts >= revoked_at
