-- The bar table after the latest fetches: their last bar for each date and valid symbol, and the other stored bars without repeats.
WITH latest AS (
    SELECT "asof", symbol, open, high, low, close, volume FROM explode_bar_responses
    WHERE regexp_full_match(symbol, '[A-Z.]+')
    QUALIFY row_number() OVER (PARTITION BY "asof", symbol ORDER BY fetched_at DESC, page DESC, idx DESC) = 1
)
SELECT * FROM latest
UNION ALL
SELECT DISTINCT "asof", symbol, open, high, low, close, volume FROM daily_bars d
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l."asof" = d."asof" AND l.symbol = d.symbol)
