WITH t AS (SELECT DISTINCT ON (trip_id) * FROM trips),
p AS (SELECT CASE WHEN regexp_matches(starttime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?$') THEN try_cast(starttime AS TIMESTAMP)
    WHEN regexp_matches(starttime, '^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:[0-5]\d$') THEN try_strptime(starttime, '%m/%d/%Y %H:%M:%S') END AS a, CASE WHEN regexp_matches(stoptime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?$') THEN try_cast(stoptime AS TIMESTAMP)
    WHEN regexp_matches(stoptime, '^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:[0-5]\d$') THEN try_strptime(stoptime, '%m/%d/%Y %H:%M:%S') END AS b FROM t),
r AS (SELECT * FROM p WHERE a < b),
days AS (SELECT DISTINCT unnest(generate_series(date_trunc('day', a), date_trunc('day', b), INTERVAL 1 DAY)) AS moment FROM r),
changes AS (SELECT moment, sum(n) AS n FROM (SELECT a AS moment, 1 AS n FROM r UNION ALL SELECT b, -1 FROM r UNION ALL SELECT moment, 0 FROM days) GROUP BY moment),
opened AS (SELECT moment, sum(n) OVER (ORDER BY moment) AS n FROM changes)
SELECT CAST(moment AS DATE) AS day, CAST(max(n) AS BIGINT) AS peak, arg_min(moment, (-n, moment)) AS peak_at FROM opened GROUP BY day HAVING max(n) > 0
