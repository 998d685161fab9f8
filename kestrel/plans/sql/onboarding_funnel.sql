-- Steps towards trading that owners took before April 2024, by month of registration.
WITH used AS (
    SELECT owner_id, min(dt) FILTER (access_kind IN ('paper_v1', 'paper_v2')) AS paper, min(dt) FILTER (access_kind IN ('live_v1', 'live_v2')) AS live
    FROM build_activity WHERE dt < DATE '2024-04-01' GROUP BY owner_id
),
steps AS (
    SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS "month", u.paper, u.live,
           o.owner_id IN (SELECT owner_id FROM access_keys WHERE owner_id IS NOT NULL) AS has_key,
           o.owner_id IN (SELECT owner_id FROM weekly_funded_owners WHERE owner_id IS NOT NULL) AS has_funds
    FROM owners o LEFT JOIN used u ON o.owner_id = u.owner_id
)
SELECT "month", count(*) AS owners, count(*) FILTER (has_key) AS with_key, count(paper) AS paper, count(live) AS live,
       count(*) FILTER (paper < live) AS paper_then_live, count(*) FILTER (has_funds) AS funded,
       count(*) FILTER (has_funds AND live IS NOT NULL) AS live_and_funded
FROM steps GROUP BY "month"
