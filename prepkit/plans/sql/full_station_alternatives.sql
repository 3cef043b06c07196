WITH pages AS (SELECT response_id, fetched_at, body::JSON AS doc FROM api_responses
  WHERE url LIKE '%/v2/station_status.json%' AND http_status = 200 AND body IS NOT NULL
    AND trim(regexp_replace(body, '\s', ' ', 'g')) <> '' AND json_valid(body)),
items AS (SELECT response_id, fetched_at, unnest(json_extract(doc, '$.data.stations[*]')) AS s,
  generate_subscripts(json_extract(doc, '$.data.stations[*]'), 1) AS place FROM pages),
reports AS (SELECT response_id, fetched_at, place, CAST(json_extract_string(s, '$.station_id') AS BIGINT) AS station_id,
  TRY_CAST(json_extract_string(s, '$.num_bikes_available') AS BIGINT) AS bikes,
  TRY_CAST(json_extract_string(s, '$.num_docks_available') AS BIGINT) AS docks,
  make_timestamp(TRY_CAST(json_extract_string(s, '$.last_reported') AS BIGINT) * 1000000) AS last_reported FROM items),
latest AS (SELECT DISTINCT ON (station_id) * FROM reports
  ORDER BY station_id, last_reported DESC NULLS LAST, fetched_at DESC, response_id DESC, place DESC),
now AS (SELECT station_id, latitude, longitude, docks FROM stations JOIN latest USING (station_id) WHERE status = 'active'),
pairs AS (SELECT f.station_id, o.station_id AS free_station_id, o.docks,
  pow(sin(radians(o.latitude - f.latitude) / 2), 2)
    + cos(radians(f.latitude)) * cos(radians(o.latitude)) * pow(sin(radians(o.longitude - f.longitude) / 2), 2) AS a
  FROM now f, now o WHERE f.docks = 0 AND o.docks > 0),
far AS (SELECT *, 2 * atan2(sqrt(a), sqrt(1 - a)) * 6371000 AS metres FROM pairs)
SELECT station_id, CAST(row_number() OVER (PARTITION BY station_id ORDER BY metres, free_station_id) AS INTEGER) AS rank,
  free_station_id, docks, metres FROM far QUALIFY rank <= 3
