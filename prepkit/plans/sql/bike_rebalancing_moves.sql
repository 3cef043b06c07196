WITH dt AS (SELECT *, (CASE WHEN regexp_matches(starttime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?$') THEN try_cast(starttime AS TIMESTAMP) WHEN regexp_matches(starttime, '^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:[0-5]\d$') THEN try_strptime(starttime, '%m/%d/%Y %H:%M:%S') END) AS ts FROM (SELECT DISTINCT ON (trip_id) * FROM trips)),
  o AS (SELECT bikeid, lag(trip_id) OVER w AS from_trip_id, trip_id AS to_trip_id, lag(end_station_id) OVER w AS from_station_id,
          start_station_id AS to_station_id FROM dt WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY bikeid ORDER BY ts, trip_id))
SELECT * FROM o WHERE from_station_id IS NOT NULL AND to_station_id IS NOT NULL AND from_station_id <> to_station_id
