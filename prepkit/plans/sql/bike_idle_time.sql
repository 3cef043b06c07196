WITH t AS (SELECT *, (CASE WHEN regexp_matches(starttime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?$') THEN try_cast(starttime AS TIMESTAMP) WHEN regexp_matches(starttime, '^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:[0-5]\d$') THEN try_strptime(starttime, '%m/%d/%Y %H:%M:%S') END) AS ts, (CASE WHEN regexp_matches(stoptime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?$') THEN try_cast(stoptime AS TIMESTAMP) WHEN regexp_matches(stoptime, '^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:[0-5]\d$') THEN try_strptime(stoptime, '%m/%d/%Y %H:%M:%S') END) AS te FROM (SELECT DISTINCT ON (trip_id) * FROM trips)), n AS (SELECT *, lead(trip_id) OVER w AS next_trip_id, lead(ts) OVER w AS next_ts FROM t WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY bikeid ORDER BY ts, trip_id))
SELECT bikeid, trip_id, next_trip_id, end_station_id AS station_id, (epoch_us(next_ts) - epoch_us(te)) / 1000000.0::DOUBLE AS idle_seconds FROM n WHERE next_trip_id IS NOT NULL
