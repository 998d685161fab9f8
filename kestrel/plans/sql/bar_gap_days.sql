-- Weekdays without a stored bar between a symbol's first and last one.
WITH days AS (SELECT CAST(unnest(range(min("asof"), max("asof"), INTERVAL 1 DAY)) AS DATE) AS day FROM daily_bars),
spans AS (SELECT symbol, min("asof") AS low, max("asof") AS high FROM daily_bars GROUP BY symbol)
SELECT symbol, day AS "asof", (SELECT count(DISTINCT symbol) FROM daily_bars WHERE "asof" = day) AS symbols_stored
FROM spans JOIN days ON day > low AND day < high
WHERE isodow(day) < 6 AND NOT EXISTS (FROM daily_bars b WHERE b.symbol = spans.symbol AND b."asof" = day)
