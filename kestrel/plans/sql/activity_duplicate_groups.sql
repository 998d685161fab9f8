-- Days, owners and kinds whose two counts differ.
SELECT dt, owner_id, access_kind, count(*) AS row_count, list(count ORDER BY count) AS counts
FROM build_activity
GROUP BY ALL
HAVING row_count > 1
