-- Requests whose path contains brokerapi.
SELECT path, owner_id, acc_id, elapsed, method, query, key_id, correspondent, body, ts, env
FROM http_logs
WHERE strpos(path, 'brokerapi') > 0
