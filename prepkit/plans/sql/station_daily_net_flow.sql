WITH dt AS (SELECT DISTINCT ON (trip_id) * FROM trips),
  e AS (SELECT start_station_id AS station_id, CAST((CASE WHEN regexp_matches(starttime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?$') THEN try_cast(starttime AS TIMESTAMP) WHEN regexp_matches(starttime, '^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:[0-5]\d$') THEN try_strptime(starttime, '%m/%d/%Y %H:%M:%S') END) AS DATE) AS day, 1 AS dep, 0 AS arr FROM dt
        UNION ALL SELECT end_station_id, CAST((CASE WHEN regexp_matches(stoptime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?$') THEN try_cast(stoptime AS TIMESTAMP) WHEN regexp_matches(stoptime, '^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:[0-5]\d$') THEN try_strptime(stoptime, '%m/%d/%Y %H:%M:%S') END) AS DATE), 0, 1 FROM dt)
SELECT station_id, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
  CAST(sum(arr) - sum(dep) AS BIGINT) AS net FROM e WHERE station_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
