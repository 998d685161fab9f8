-- Identified requests since 2019, with the key recovered from proxied calls and the kind of API that the path's beginning names.
WITH kinds(beginning, kind) AS (
    VALUES ('/gobroker/api/v1', 'live_v1'), ('/gobroker/api/v2', 'live_v2'), ('/papertrader/api/v1', 'paper_v1'),
           ('/papertrader/api/v2', 'paper_v2'), ('/apigateway/_tradingview', 'tradingview'),
           ('/gobroker/api/_internal/', 'internal'), ('/gomarkets', 'data'), ('/gobroker/api/_polygon', 'polygon')
),
keyed AS (
    SELECT ts, path, owner_id, coalesce(kind, 'other') AS access_kind,
           if(kind = 'polygon', regexp_replace(body, '(?s)"\{\\"api_key_id\\":\\"(.+)\\"\}"', '\1'), key_id) AS key_id
    FROM http_logs LEFT JOIN kinds ON starts_with(path, beginning)
    WHERE ts >= TIMESTAMP '2019-01-01 00:00:00'
)
SELECT ts, path, owner_id, key_id, access_kind FROM keyed WHERE concat(owner_id, key_id) <> ''
