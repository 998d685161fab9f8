-- For each week in which owners began to use the trading or data APIs: those active in each week until 2024-04-01.
WITH weeks AS (
    SELECT DISTINCT owner_id, CAST(date_trunc('week', dt) AS DATE) AS week FROM build_activity
    WHERE access_kind IN ('live_v1', 'live_v2', 'paper_v1', 'paper_v2', 'data') AND dt < DATE '2024-04-01'
),
cohorts AS (SELECT owner_id, min(week) AS cohort_week FROM weeks GROUP BY owner_id),
grid AS (
    SELECT cohort_week, count(*) AS cohort_size,
           CAST(unnest(range(cohort_week, DATE '2024-04-01', INTERVAL 7 DAY)) AS DATE) AS week
    FROM cohorts GROUP BY cohort_week
)
SELECT g.cohort_week, g.week, g.cohort_size,
       (SELECT count(*) FROM weeks w JOIN cohorts c USING (owner_id) WHERE c.cohort_week = g.cohort_week AND w.week = g.week) AS active_owners
FROM grid g
