-- Each week's active or funded owners, with what they were.
SELECT dt, owner_id, bool_or(active) AS active, bool_or(NOT active) AS funded
FROM (SELECT *, true AS active FROM weekly_active_owners UNION ALL SELECT *, false FROM weekly_funded_owners)
GROUP BY ALL
