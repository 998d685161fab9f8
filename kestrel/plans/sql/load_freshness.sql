-- Newest landed and loaded day of each load, and the days between them.
WITH newest AS (
    SELECT 'log_archive' AS source,
           (SELECT max(strptime(regexp_extract(file, '(\d{4}/\d{2}/\d{2})/[^/]*$', 1), '%Y/%m/%d')::DATE) FROM log_lines) AS newest_landed,
           (SELECT CAST(max(ts) AS DATE) FROM log_checkpoints) AS newest_loaded
    UNION ALL
    SELECT 'daily_bars', (SELECT max("asof") FROM explode_bar_responses WHERE regexp_full_match(symbol, '[A-Z.]+')),
           (SELECT max("asof") FROM daily_bars)
)
SELECT *, newest_landed - newest_loaded AS lag_days FROM newest
