-- Owners per New York day in each report group; a day on which only kinds without a group were used has zeros.
WITH groups(access_kind, title) AS (
    VALUES ('live_v1', 'live'), ('live_v2', 'live'), ('paper_v1', 'paper'), ('paper_v2', 'paper'), ('internal', 'dashboard'),
           ('polygon', 'polygon'), ('tradingview', 'tradingview'), ('other', 'other')
),
members AS (SELECT DISTINCT dt, title, owner_id FROM build_activity LEFT JOIN groups USING (access_kind)),
sizes AS (SELECT dt, map_from_entries(list((coalesce(title, '-'), n))) AS n FROM (SELECT dt, title, count(*) AS n FROM members GROUP BY ALL) GROUP BY dt)
SELECT dt, coalesce(n['live'], 0) AS live_api_users, coalesce(n['paper'], 0) AS paper_api_users,
       coalesce(n['dashboard'], 0) AS dashboard_users, coalesce(n['polygon'], 0) AS polygon_users,
       coalesce(n['tradingview'], 0) AS tradinview_users, coalesce(n['other'], 0) AS other_users
FROM sizes
