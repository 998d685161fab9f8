-- Requests that name no owner with a closed account, none of their keys, and no account that is theirs alone.
WITH gone AS (SELECT DISTINCT owner_id FROM owners WHERE status = 'ACCOUNT_CLOSED'),
names AS (
    SELECT lower(owner_id) AS name FROM gone
    UNION SELECT lower(k.key_id) FROM access_keys k JOIN gone USING (owner_id)
    UNION SELECT CAST(a.account_id AS VARCHAR) FROM account_owners a LEFT JOIN gone g ON a.owner_id = g.owner_id
          GROUP BY a.account_id HAVING count(*) = count(g.owner_id)
)
SELECT path, owner_id, acc_id, elapsed, method, query, key_id, correspondent, body, ts, env
FROM http_logs
WHERE NOT list_has_any(regexp_extract_all(lower(concat_ws(' ', owner_id, acc_id, key_id, path, query, body)), '[a-z0-9-]+'),
                       coalesce((SELECT list(name) FROM names WHERE name IS NOT NULL), []))
