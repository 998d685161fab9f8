-- Requested dates for which no fetch returned a bar.
SELECT "asof", count(DISTINCT fetched_at) AS fetches,
       list_sort(coalesce(list(DISTINCT payload->>'status') FILTER (WHERE payload->>'status' IS NOT NULL), [])) AS statuses
FROM bar_responses
GROUP BY "asof"
HAVING sum(coalesce(json_array_length(json_extract(payload, '$.results')), 0)) = 0
