-- Each distinct path (NULL included) with its access kind.
SELECT path, CASE WHEN starts_with(path, '/gobroker/api/v1') THEN 'live_v1'
              WHEN starts_with(path, '/gobroker/api/v2') THEN 'live_v2'
              WHEN starts_with(path, '/papertrader/api/v1') THEN 'paper_v1'
              WHEN starts_with(path, '/papertrader/api/v2') THEN 'paper_v2'
              WHEN starts_with(path, '/apigateway/_tradingview') THEN 'tradingview'
              WHEN starts_with(path, '/gobroker/api/_internal/') THEN 'internal'
              WHEN starts_with(path, '/gomarkets') THEN 'data'
              WHEN starts_with(path, '/gobroker/api/_polygon') THEN 'polygon'
              ELSE 'other' END AS access_kind
FROM (SELECT DISTINCT path FROM http_logs) p
