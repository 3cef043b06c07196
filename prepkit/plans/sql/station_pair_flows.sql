WITH dt AS (SELECT DISTINCT ON (trip_id) * FROM trips)
SELECT start_station_id, end_station_id, count(*) AS rides, avg(tripduration) AS avg_tripduration FROM dt
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL
