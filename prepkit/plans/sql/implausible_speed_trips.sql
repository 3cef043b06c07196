WITH dt AS (SELECT *, CASE WHEN (pow(sin((radians(end_station_latitude) - radians(start_station_latitude)) / 2), 2)
          + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
          * pow(sin((radians(end_station_longitude) - radians(start_station_longitude)) / 2), 2)) < 0 THEN 0.0 WHEN (pow(sin((radians(end_station_latitude) - radians(start_station_latitude)) / 2), 2)
          + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
          * pow(sin((radians(end_station_longitude) - radians(start_station_longitude)) / 2), 2)) > 1 THEN 1.0 ELSE (pow(sin((radians(end_station_latitude) - radians(start_station_latitude)) / 2), 2)
          + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
          * pow(sin((radians(end_station_longitude) - radians(start_station_longitude)) / 2), 2)) END AS a FROM (SELECT DISTINCT ON (trip_id) * FROM trips)), m AS (SELECT trip_id, bikeid, tripduration, (atan2(sqrt(a), sqrt(1 - a)) * 2 * 6371000.0 / 1609.344) AS miles FROM dt)
SELECT trip_id, bikeid, miles, miles / (tripduration / 3600.0) AS mph FROM m
WHERE miles IS NOT NULL AND tripduration > 0 AND miles / (tripduration / 3600.0) > 25
