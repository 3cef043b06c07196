WITH dt AS (SELECT DISTINCT ON (trip_id) * FROM trips),
  r AS (SELECT start_station_id AS station_id, start_station_latitude AS lat, start_station_longitude AS lon FROM dt
        UNION ALL SELECT end_station_id, end_station_latitude, end_station_longitude FROM dt),
  j AS (SELECT r.*, s.latitude AS clat, s.longitude AS clon FROM r JOIN stations s USING (station_id)
        WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0.0 AND lon = 0.0)),
  m AS (SELECT station_id, atan2(sqrt(a), sqrt(1 - a)) * 2 * 6371000.0 AS off FROM
        (SELECT *, CASE WHEN (pow(sin((radians(clat) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(clat)) * pow(sin((radians(clon) - radians(lon)) / 2), 2)) < 0 THEN 0.0 WHEN (pow(sin((radians(clat) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(clat)) * pow(sin((radians(clon) - radians(lon)) / 2), 2)) > 1 THEN 1.0 ELSE (pow(sin((radians(clat) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(clat)) * pow(sin((radians(clon) - radians(lon)) / 2), 2)) END AS a FROM j))
SELECT station_id, count(*) AS reports_off, max(off) AS max_offset_m FROM m WHERE off > 50 GROUP BY 1
