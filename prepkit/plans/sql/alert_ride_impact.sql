WITH t AS (SELECT *, (CASE WHEN regexp_matches(starttime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?$') THEN try_cast(starttime AS TIMESTAMP) WHEN regexp_matches(starttime, '^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:[0-5]\d$') THEN try_strptime(starttime, '%m/%d/%Y %H:%M:%S') END) AS ts, (CASE WHEN regexp_matches(stoptime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?$') THEN try_cast(stoptime AS TIMESTAMP) WHEN regexp_matches(stoptime, '^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:[0-5]\d$') THEN try_strptime(stoptime, '%m/%d/%Y %H:%M:%S') END) AS te FROM (SELECT DISTINCT ON (trip_id) * FROM trips)), a AS (SELECT fetched_at, unnest(CASE WHEN json_type(body::JSON) = 'ARRAY' THEN body::JSON::JSON[] ELSE [body::JSON] END) AS s FROM api_responses
    WHERE url LIKE '%/v2/system_alerts.json%' AND http_status = 200 AND json_valid(body)),
  i AS (SELECT s ->> '$.alert_id' AS alert_id, unnest(json_extract_string(s, '$.station_ids[*]')) AS sid, s -> '$.times' AS times FROM a),
  w AS (SELECT alert_id, try_cast(sid AS BIGINT) AS sid, unnest(times::JSON[]) AS x FROM i),
  v AS (SELECT DISTINCT alert_id, sid, make_timestamp((x ->> '$.start')::BIGINT * 1000000) AS b, make_timestamp((x ->> '$.end')::BIGINT * 1000000) AS e FROM w),
  h AS (SELECT alert_id, count(DISTINCT trip_id) AS rides FROM v JOIN t ON start_station_id = sid AND ts >= b AND ts < e GROUP BY 1)
SELECT DISTINCT a.s ->> '$.alert_id' AS alert_id, coalesce(rides, 0) AS rides FROM a LEFT JOIN h ON h.alert_id = (a.s ->> '$.alert_id')
