WITH dt AS (SELECT *, CASE WHEN (pow(sin((radians(end_station_latitude) - radians(start_station_latitude)) / 2), 2)
          + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
          * pow(sin((radians(end_station_longitude) - radians(start_station_longitude)) / 2), 2)) < 0 THEN 0.0 WHEN (pow(sin((radians(end_station_latitude) - radians(start_station_latitude)) / 2), 2)
          + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
          * pow(sin((radians(end_station_longitude) - radians(start_station_longitude)) / 2), 2)) > 1 THEN 1.0 ELSE (pow(sin((radians(end_station_latitude) - radians(start_station_latitude)) / 2), 2)
          + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
          * pow(sin((radians(end_station_longitude) - radians(start_station_longitude)) / 2), 2)) END AS a FROM (SELECT DISTINCT ON (trip_id) * FROM trips))
SELECT start_station_id, count(*) AS rides, coalesce(sum((atan2(sqrt(a), sqrt(1 - a)) * 2 * 6371000.0 / 1609.344)), 0.0) AS miles_total, avg((atan2(sqrt(a), sqrt(1 - a)) * 2 * 6371000.0 / 1609.344)) AS miles_avg
FROM dt WHERE start_station_id IS NOT NULL GROUP BY 1
