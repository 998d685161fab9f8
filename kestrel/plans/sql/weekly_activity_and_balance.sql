-- Owners per week: active, funded, and either.
SELECT dt, count_if(active) AS activity_active, count_if(funded) AS db_active, count(*) AS total_active
FROM align_weekly_owners
GROUP BY dt
