WITH t AS (SELECT *, (CASE WHEN regexp_matches(starttime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?$') THEN try_cast(starttime AS TIMESTAMP) WHEN regexp_matches(starttime, '^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:[0-5]\d$') THEN try_strptime(starttime, '%m/%d/%Y %H:%M:%S') END) AS ts, (CASE WHEN regexp_matches(stoptime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?$') THEN try_cast(stoptime AS TIMESTAMP) WHEN regexp_matches(stoptime, '^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:[0-5]\d$') THEN try_strptime(stoptime, '%m/%d/%Y %H:%M:%S') END) AS te FROM (SELECT DISTINCT ON (trip_id) * FROM trips)), p AS (SELECT *, lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from) AS valid_to FROM (SELECT DISTINCT ON (station_id, valid_from) * FROM station_changes ORDER BY station_id, valid_from, change_id DESC)), a AS (SELECT trip_id, max(nullif(lower(trim(user_id, ' ')), '')) AS user_id FROM ride_accounts GROUP BY 1)
SELECT trip_id, bikeid, usertype, user_id, ts AS started_at, te AS stopped_at, start_station_id, s.station_name AS start_station_name,
  end_station_id, e.station_name AS end_station_name,
  round(2 * 6371000.0 * atan2(sqrt((pow(sin((radians(end_station_latitude) - radians(start_station_latitude)) / 2), 2) + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude)) * pow(sin((radians(end_station_longitude) - radians(start_station_longitude)) / 2), 2))), sqrt(1 - (pow(sin((radians(end_station_latitude) - radians(start_station_latitude)) / 2), 2) + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude)) * pow(sin((radians(end_station_longitude) - radians(start_station_longitude)) / 2), 2)))) / 1609.344, 2) AS distance
FROM t LEFT JOIN a USING (trip_id)
LEFT JOIN p s ON s.station_id = start_station_id AND ts >= s.valid_from AND (s.valid_to IS NULL OR ts < s.valid_to)
LEFT JOIN p e ON e.station_id = end_station_id AND te >= e.valid_from AND (e.valid_to IS NULL OR te < e.valid_to)
