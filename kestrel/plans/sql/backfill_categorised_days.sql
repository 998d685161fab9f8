-- Detailed labels of the requests stored on 2024-02-01 to 2024-02-07.
SELECT ts, path, owner_id,
       CASE WHEN starts_with(path, '/gobroker/api/_polygon')
              THEN regexp_replace(body, '(?s)"\{\\"api_key_id\\":\\"(.+)\\"\}"', '\1')
              ELSE key_id END AS key_id,
       CASE WHEN path LIKE '%/gobroker/api/v1%' THEN 'live_v1'
              WHEN path LIKE '%/gobroker/api/v2%' THEN 'live_v2'
              WHEN path LIKE '%/papertrader/api/v1%' THEN 'paper_v1'
              WHEN path LIKE '%/papertrader/api/v2%' THEN 'paper_v2'
              WHEN path LIKE '%/papertrader/api/_internal%' THEN 'paper_dash'
              WHEN path LIKE '%/apigateway/_tradingview%' THEN 'tradingview'
              WHEN path LIKE '%/papertrader/api/_tradingview/%' THEN 'tradingview'
              WHEN path LIKE '%/gobroker/api/_tradingview/%' THEN 'tradingview'
              WHEN path LIKE '%/gobroker/api/_ifttt%' THEN 'ifttt'
              WHEN path LIKE '%/gobroker/api/_zaam/%' THEN 'zaam'
              WHEN path LIKE '%/gobroker/api/_internal/%' THEN 'internal'
              WHEN path LIKE '%/gomarkets%' THEN 'data'
              WHEN path LIKE '%stream%' THEN 'data'
              WHEN path LIKE '%/gobroker/api/_polygon%' THEN 'polygon'
              WHEN path LIKE '%/_brokerapi/%' THEN 'brokerapi'
              WHEN path LIKE '%_brokerdash/internal%' THEN 'brokerinternal'
              WHEN path LIKE '%_internalbrokerapi%' THEN 'brokerinternal'
              WHEN path LIKE '%oauth%' THEN 'oauth'
              ELSE 'other' END AS access_kind
FROM http_logs
WHERE ts > TIMESTAMP '2022-03-14 00:00:00'
  AND CAST(ts AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-07'
