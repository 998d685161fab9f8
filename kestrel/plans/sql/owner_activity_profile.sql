-- Per owner: first and last day, active days and kinds used.
SELECT owner_id, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS active_days, list_sort(list(DISTINCT access_kind)) AS kinds
FROM build_activity
GROUP BY owner_id
