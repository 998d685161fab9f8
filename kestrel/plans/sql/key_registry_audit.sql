-- Keys seen in requests compared with the registry.
WITH seen AS (SELECT key_id, list_sort(list(DISTINCT owner_id) FILTER (length(owner_id) > 0)) AS log_owners FROM build_key_mapping GROUP BY key_id)
SELECT key_id, coalesce(log_owners, []) AS log_owners, k.owner_id AS registry_owner,
       CASE WHEN k.key_id IS NULL THEN 'unregistered' WHEN coalesce(len(log_owners), 0) = 0 THEN 'no_owner'
            WHEN list_contains(log_owners, k.owner_id) THEN 'match' ELSE 'mismatch' END AS status
FROM seen LEFT JOIN access_keys k USING (key_id)
