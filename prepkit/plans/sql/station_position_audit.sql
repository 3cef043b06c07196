WITH t AS (SELECT *, (CASE WHEN regexp_matches(starttime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?$') THEN try_cast(starttime AS TIMESTAMP) WHEN regexp_matches(starttime, '^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:[0-5]\d$') THEN try_strptime(starttime, '%m/%d/%Y %H:%M:%S') END) AS ts, (CASE WHEN regexp_matches(stoptime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?$') THEN try_cast(stoptime AS TIMESTAMP) WHEN regexp_matches(stoptime, '^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:[0-5]\d$') THEN try_strptime(stoptime, '%m/%d/%Y %H:%M:%S') END) AS te FROM (SELECT DISTINCT ON (trip_id) * FROM trips)), p AS (SELECT *, lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from) AS valid_to FROM (SELECT DISTINCT ON (station_id, valid_from) * FROM station_changes ORDER BY station_id, valid_from, change_id DESC)),
  r AS (SELECT start_station_id AS sid, start_station_latitude AS lat, start_station_longitude AS lon, ts AS moment FROM t
    UNION ALL SELECT end_station_id, end_station_latitude, end_station_longitude, te FROM t)
SELECT change_id, station_id, valid_from, count(sid) AS reports, count(*) FILTER (WHERE 2 * 6371000.0 * atan2(sqrt((pow(sin((radians(latitude) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(lon)) / 2), 2))), sqrt(1 - (pow(sin((radians(latitude) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(lon)) / 2), 2)))) > 50) AS reports_off
FROM p LEFT JOIN r ON sid = station_id AND moment >= valid_from AND (valid_to IS NULL OR moment < valid_to) AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
