WITH d AS (SELECT body::JSON AS doc FROM api_responses WHERE url LIKE '%/v2/system_alerts.json%' AND http_status = 200 AND json_valid(body)),
  a AS (SELECT unnest(CASE WHEN json_type(doc) = 'ARRAY' THEN doc::JSON[] ELSE [doc] END) AS al FROM d),
  s AS (SELECT json_extract_string(al, '$.alert_id') AS alert_id, json_extract_string(al, '$.type') AS type,
          unnest(json_extract_string(al, '$.station_ids[*]')) AS sid, json_extract(al, '$.times') AS times FROM a),
  w AS (SELECT alert_id, type, sid, unnest(times::JSON[]) AS t FROM s)
SELECT DISTINCT alert_id, try_cast(sid AS BIGINT) AS station_id, type,
  make_timestamp(CAST(json_extract_string(t, '$.start') AS BIGINT) * 1000000) AS window_start,
  make_timestamp(CAST(json_extract_string(t, '$.end') AS BIGINT) * 1000000) AS window_end FROM w
