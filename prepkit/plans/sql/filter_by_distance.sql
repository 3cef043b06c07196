WITH dt AS (SELECT *, CASE WHEN (pow(sin((radians(end_station_latitude) - radians(start_station_latitude)) / 2), 2)
          + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
          * pow(sin((radians(end_station_longitude) - radians(start_station_longitude)) / 2), 2)) < 0 THEN 0.0 WHEN (pow(sin((radians(end_station_latitude) - radians(start_station_latitude)) / 2), 2)
          + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
          * pow(sin((radians(end_station_longitude) - radians(start_station_longitude)) / 2), 2)) > 1 THEN 1.0 ELSE (pow(sin((radians(end_station_latitude) - radians(start_station_latitude)) / 2), 2)
          + cos(radians(start_station_latitude)) * cos(radians(end_station_latitude))
          * pow(sin((radians(end_station_longitude) - radians(start_station_longitude)) / 2), 2)) END AS a FROM trips)
SELECT bikeid AS bike_id, CAST(round(CAST(CAST((atan2(sqrt(a), sqrt(1 - a)) * 2 * 6371000.0 / 1609.344) AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE) AS distance FROM dt WHERE CAST(round(CAST(CAST((atan2(sqrt(a), sqrt(1 - a)) * 2 * 6371000.0 / 1609.344) AS VARCHAR) AS DECIMAL(38,17)), 2) AS DOUBLE) >= 2.0
