-- New bars: valid keys absent from the stored table, from the earliest fetch carrying each.
WITH bars AS (
    SELECT r."asof", r.fetched_at, r.page, CAST(u.idx - 1 AS INTEGER) AS idx,
           u.bar->>'T' AS symbol,
           CAST(u.bar->>'o' AS DECIMAL(38,10)) AS open, CAST(u.bar->>'h' AS DECIMAL(38,10)) AS high,
           CAST(u.bar->>'l' AS DECIMAL(38,10)) AS low, CAST(u.bar->>'c' AS DECIMAL(38,10)) AS close,
           CAST(u.bar->>'v' AS DECIMAL(38,10)) AS volume
    FROM bar_responses r,
         LATERAL (SELECT unnest(CAST(json_extract(r.payload, '$.results') AS JSON[])) AS bar,
                         generate_subscripts(CAST(json_extract(r.payload, '$.results') AS JSON[]), 1) AS idx) u
),
fresh AS (
    SELECT b.* FROM bars b
    WHERE regexp_full_match(b.symbol, '[A-Z.]+')
      AND NOT EXISTS (SELECT 1 FROM daily_bars d WHERE d."asof" = b."asof" AND d.symbol = b.symbol)
),
ranked AS (
    SELECT *, min(fetched_at) OVER (PARTITION BY "asof", symbol) AS first_fetch FROM fresh
)
SELECT "asof", symbol, open, high, low, close, volume FROM ranked WHERE fetched_at = first_fetch
