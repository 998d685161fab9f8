-- Orders placed through the API per New York day, symbol and kind of account, and limit prices that the day reached.
WITH posts AS (
    SELECT DISTINCT * FROM http_logs WHERE upper(method) = 'POST' AND path LIKE '%/orders%' AND json_valid(body)
),
items AS (
    SELECT CAST(ts AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS DATE) AS dt, path LIKE '%/papertrader/%' AS paper,
           unnest(CASE WHEN json_type(body, '$.orders') = 'ARRAY' THEN CAST(json_extract(body, '$.orders') AS JSON[]) ELSE [CAST(body AS JSON)] END) AS item
    FROM posts
),
placed AS (
    SELECT dt, paper, item ->> '$.symbol' AS symbol, item ->> '$.side' AS side, TRY_CAST(item ->> '$.qty' AS DECIMAL(38, 10)) AS qty,
           TRY_CAST(item ->> '$.limit_price' AS DECIMAL(38, 10)) AS price
    FROM items WHERE json_type(item, '$.symbol') = 'VARCHAR'
),
reach AS (
    SELECT "asof" AS dt, symbol, min(low) AS low, max(high) AS high FROM daily_bars GROUP BY ALL
)
SELECT p.dt, p.symbol, p.paper, count(*) AS orders, coalesce(sum(qty) FILTER (side = 'buy'), 0) AS buy_qty,
       coalesce(sum(qty) FILTER (side = 'sell'), 0) AS sell_qty, count(price) AS limit_orders,
       CASE WHEN any_value(low) IS NOT NULL THEN count(*) FILTER (CASE side WHEN 'buy' THEN price >= low ELSE price <= high END) END AS reached
FROM placed p LEFT JOIN reach r ON p.dt = r.dt AND p.symbol = r.symbol
WHERE p.symbol <> '' AND side IN ('buy', 'sell') AND qty > 0
GROUP BY p.dt, p.symbol, p.paper
