WITH t AS (SELECT DISTINCT ON (trip_id) * FROM trips),
p AS (
  SELECT start_station_id, usertype, bikeid,
    CASE WHEN regexp_full_match(starttime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(starttime AS TIMESTAMP)
         WHEN regexp_full_match(starttime, '\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(starttime, '%m/%d/%Y %H:%M:%S') END AS ts,
    least(1.0, greatest(0.0, pow(sin(radians(end_station_latitude - start_station_latitude) / 2), 2)
      + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
      * pow(sin(radians(end_station_longitude - start_station_longitude) / 2), 2)))
      + 0 * (end_station_latitude + start_station_latitude + end_station_longitude + start_station_longitude) AS a
  FROM t),
r AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS month, start_station_id, usertype, bikeid,
  coalesce(2 * atan2(sqrt(a), sqrt(1 - a)) * 6371000 / 1609.344, 0) AS d FROM p)
SELECT CAST(3 - bit_count(CAST(grouping(month, start_station_id, usertype) AS INTEGER)) AS INTEGER) AS level,
  month, start_station_id, usertype, count(*) AS rides, count(DISTINCT bikeid) AS bikes, sum(d) AS miles
FROM r GROUP BY ROLLUP (month, start_station_id, usertype)
