WITH dt AS (SELECT *, (CASE WHEN regexp_matches(starttime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?$') THEN try_cast(starttime AS TIMESTAMP) WHEN regexp_matches(starttime, '^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:[0-5]\d$') THEN try_strptime(starttime, '%m/%d/%Y %H:%M:%S') END) AS s, (CASE WHEN regexp_matches(stoptime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?$') THEN try_cast(stoptime AS TIMESTAMP) WHEN regexp_matches(stoptime, '^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:[0-5]\d$') THEN try_strptime(stoptime, '%m/%d/%Y %H:%M:%S') END) AS e FROM (SELECT DISTINCT ON (trip_id) * FROM trips)),
  v AS (SELECT trip_id, CASE WHEN s IS NULL OR e IS NULL THEN 'bad_time' WHEN e < s THEN 'negative_duration'
      WHEN start_station_id IS NULL OR end_station_id IS NULL THEN 'missing_station'
      WHEN start_station_latitude IS NULL OR start_station_longitude IS NULL OR end_station_latitude IS NULL OR end_station_longitude IS NULL
        OR NOT (start_station_latitude BETWEEN -90 AND 90) OR NOT (end_station_latitude BETWEEN -90 AND 90)
        OR NOT (start_station_longitude BETWEEN -180 AND 180) OR NOT (end_station_longitude BETWEEN -180 AND 180)
        OR (start_station_latitude = 0.0 AND start_station_longitude = 0.0) OR (end_station_latitude = 0.0 AND end_station_longitude = 0.0)
      THEN 'bad_coordinates' END AS reason FROM dt)
SELECT trip_id, reason IS NULL AS valid, reason FROM v
