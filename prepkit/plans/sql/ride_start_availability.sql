WITH pages AS (SELECT response_id, fetched_at, body::JSON AS doc FROM api_responses
  WHERE url LIKE '%/v2/station_status.json%' AND http_status = 200 AND body IS NOT NULL
    AND trim(regexp_replace(body, '\s', ' ', 'g')) <> '' AND json_valid(body)),
items AS (SELECT response_id, fetched_at, unnest(json_extract(doc, '$.data.stations[*]')) AS s,
  generate_subscripts(json_extract(doc, '$.data.stations[*]'), 1) AS place FROM pages),
reports AS (SELECT response_id, fetched_at, place, CAST(json_extract_string(s, '$.station_id') AS BIGINT) AS station_id,
  TRY_CAST(json_extract_string(s, '$.num_bikes_available') AS BIGINT) AS bikes,
  TRY_CAST(json_extract_string(s, '$.num_docks_available') AS BIGINT) AS docks,
  make_timestamp(TRY_CAST(json_extract_string(s, '$.last_reported') AS BIGINT) * 1000000) AS last_reported FROM items),
latest AS (SELECT DISTINCT ON (station_id, last_reported) * FROM reports WHERE last_reported IS NOT NULL
  ORDER BY station_id, last_reported, fetched_at DESC, response_id DESC, place DESC),
rides AS (SELECT trip_id, start_station_id, CASE WHEN regexp_matches(starttime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?$') THEN try_cast(starttime AS TIMESTAMP)
    WHEN regexp_matches(starttime, '^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:[0-5]\d$') THEN try_strptime(starttime, '%m/%d/%Y %H:%M:%S') END AS ts FROM (SELECT DISTINCT ON (trip_id) * FROM trips))
SELECT r.trip_id, r.start_station_id, l.last_reported AS reported_at, l.bikes
FROM rides r ASOF LEFT JOIN latest l ON r.start_station_id = l.station_id AND r.ts >= l.last_reported
WHERE r.ts IS NOT NULL
