-- Owners of the trading or data APIs, and of any kind, per calendar month.
SELECT CAST(date_trunc('month', dt) AS DATE) AS month,
       count(DISTINCT owner_id) FILTER (access_kind IN ('live_v1', 'live_v2', 'paper_v1', 'paper_v2', 'data')) AS api_owners,
       count(DISTINCT owner_id) AS all_owners
FROM build_activity
GROUP BY ALL
