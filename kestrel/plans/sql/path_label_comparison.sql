-- Paths on which the three rule sets disagree, with their request counts.
SELECT * FROM (
    SELECT path,
           CASE WHEN starts_with(path, '/gobroker/api/v1') THEN 'live_v1'
              WHEN starts_with(path, '/gobroker/api/v2') THEN 'live_v2'
              WHEN starts_with(path, '/papertrader/api/v1') THEN 'paper_v1'
              WHEN starts_with(path, '/papertrader/api/v2') THEN 'paper_v2'
              WHEN starts_with(path, '/apigateway/_tradingview') THEN 'tradingview'
              WHEN starts_with(path, '/gobroker/api/_internal/') THEN 'internal'
              WHEN starts_with(path, '/gomarkets') THEN 'data'
              WHEN starts_with(path, '/gobroker/api/_polygon') THEN 'polygon'
              ELSE 'other' END AS full_label,
           CASE WHEN starts_with(path, '/gobroker/api/v1') THEN 'live_v1'
              WHEN starts_with(path, '/gobroker/api/v2') THEN 'live_v2'
              WHEN starts_with(path, '/papertrader/api/v1') THEN 'paper_v1'
              WHEN starts_with(path, '/papertrader/api/v2') THEN 'paper_v2'
              WHEN starts_with(path, '/apigateway/_tradingview') THEN 'tradingview'
              WHEN starts_with(path, '/gobroker/api/_internal/') THEN 'internal'
              WHEN starts_with(path, '/gomarkets') THEN 'data'
              WHEN starts_with(path, '/gobroker/api/_polygon') THEN 'polygon'
              WHEN starts_with(path, '/_brokerapi/') THEN 'brokerapi'
              ELSE 'other' END AS incremental_label,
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
              ELSE 'other' END AS pattern_label,
           requests
    FROM (SELECT path, count(*) AS requests FROM http_logs GROUP BY path) p
) s
WHERE full_label <> incremental_label OR full_label <> pattern_label
