-- Valid bars whose values differ between fetches.
WITH bars AS (
    SELECT r."asof", r.fetched_at, r.page, CAST(u.idx - 1 AS INTEGER) AS idx,
           u.bar->>'T' AS symbol,
           CAST(u.bar->>'o' AS DECIMAL(38,10)) AS open, CAST(u.bar->>'h' AS DECIMAL(38,10)) AS high,
           CAST(u.bar->>'l' AS DECIMAL(38,10)) AS low, CAST(u.bar->>'c' AS DECIMAL(38,10)) AS close,
           CAST(u.bar->>'v' AS DECIMAL(38,10)) AS volume
    FROM bar_responses r,
         LATERAL (SELECT unnest(CAST(json_extract(r.payload, '$.results') AS JSON[])) AS bar,
                         generate_subscripts(CAST(json_extract(r.payload, '$.results') AS JSON[]), 1) AS idx) u
)
SELECT "asof", symbol, count(DISTINCT fetched_at) AS fetches,
       count(DISTINCT (open, high, low, close, volume)) AS versions
FROM bars
WHERE regexp_full_match(symbol, '[A-Z.]+')
GROUP BY ALL
HAVING count(DISTINCT (open, high, low, close, volume)) >= 2
