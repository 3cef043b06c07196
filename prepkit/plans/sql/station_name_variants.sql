WITH dt AS (SELECT DISTINCT ON (trip_id) * FROM trips),
  r AS (SELECT start_station_id AS station_id, start_station_name AS station_name FROM dt
        UNION ALL SELECT end_station_id, end_station_name FROM dt),
  c AS (SELECT station_id, station_name, count(*) AS reports FROM r WHERE station_id IS NOT NULL AND station_name IS NOT NULL GROUP BY ALL)
SELECT * FROM c WHERE station_id IN (SELECT station_id FROM c GROUP BY station_id HAVING count(*) >= 2)
