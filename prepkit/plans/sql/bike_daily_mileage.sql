WITH dt AS (SELECT *, CASE WHEN (pow(sin((radians(end_station_latitude) - radians(start_station_latitude)) / 2), 2)
          + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
          * pow(sin((radians(end_station_longitude) - radians(start_station_longitude)) / 2), 2)) < 0 THEN 0.0 WHEN (pow(sin((radians(end_station_latitude) - radians(start_station_latitude)) / 2), 2)
          + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
          * pow(sin((radians(end_station_longitude) - radians(start_station_longitude)) / 2), 2)) > 1 THEN 1.0 ELSE (pow(sin((radians(end_station_latitude) - radians(start_station_latitude)) / 2), 2)
          + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
          * pow(sin((radians(end_station_longitude) - radians(start_station_longitude)) / 2), 2)) END AS a FROM (SELECT DISTINCT ON (trip_id) * FROM trips))
SELECT bikeid, CAST((CASE WHEN regexp_matches(starttime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?$') THEN try_cast(starttime AS TIMESTAMP) WHEN regexp_matches(starttime, '^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:[0-5]\d$') THEN try_strptime(starttime, '%m/%d/%Y %H:%M:%S') END) AS DATE) AS day, count(*) AS rides, coalesce(sum((atan2(sqrt(a), sqrt(1 - a)) * 2 * 6371000.0 / 1609.344)), 0.0) AS miles
FROM dt WHERE (CASE WHEN regexp_matches(starttime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?$') THEN try_cast(starttime AS TIMESTAMP) WHEN regexp_matches(starttime, '^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:[0-5]\d$') THEN try_strptime(starttime, '%m/%d/%Y %H:%M:%S') END) IS NOT NULL GROUP BY ALL
