WITH r AS (SELECT fetched_at, unnest(json_extract(body::JSON, '$.data.stations')::JSON[]) AS s FROM api_responses
    WHERE url LIKE '%/v2/station_status.json%' AND http_status = 200 AND json_valid(body)), a AS (SELECT fetched_at, unnest(CASE WHEN json_type(body::JSON) = 'ARRAY' THEN body::JSON::JSON[] ELSE [body::JSON] END) AS s FROM api_responses
    WHERE url LIKE '%/v2/system_alerts.json%' AND http_status = 200 AND json_valid(body)), x AS (SELECT 'station_status' AS feed, * FROM r UNION ALL SELECT 'system_alerts', * FROM a),
  k AS (SELECT feed, fetched_at, s, unnest(json_keys(s)) AS field FROM x)
SELECT feed, field, CASE json_type(s, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
  WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type, count(*) AS records, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM k GROUP BY ALL
