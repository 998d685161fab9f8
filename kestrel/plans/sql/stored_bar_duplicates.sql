-- Stored (asof, symbol) pairs with more than one row.
SELECT "asof", symbol, count(*) AS row_count, count(DISTINCT (open, high, low, close, volume)) AS versions
FROM daily_bars
GROUP BY ALL
HAVING count(*) >= 2
