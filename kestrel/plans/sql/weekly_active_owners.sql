-- Owners with any activity in each ISO week that ended before 2024-04-01.
SELECT DISTINCT CAST(date_trunc('week', dt) AS DATE) AS dt, owner_id
FROM build_activity
WHERE date_trunc('week', dt) + INTERVAL 7 DAY <= DATE '2024-04-01'
