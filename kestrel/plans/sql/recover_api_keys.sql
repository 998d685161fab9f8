-- Every request with the key recovered from the body on market-data proxy paths.
SELECT ts, path, owner_id,
       CASE WHEN starts_with(path, '/gobroker/api/_polygon')
              THEN regexp_replace(body, '(?s)"\{\\"api_key_id\\":\\"(.+)\\"\}"', '\1')
              ELSE key_id END AS key_id,
       body
FROM http_logs
