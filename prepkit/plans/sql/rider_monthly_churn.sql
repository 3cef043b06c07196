WITH t AS (SELECT *, (CASE WHEN regexp_matches(starttime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?$') THEN try_cast(starttime AS TIMESTAMP) WHEN regexp_matches(starttime, '^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:[0-5]\d$') THEN try_strptime(starttime, '%m/%d/%Y %H:%M:%S') END) AS ts, (CASE WHEN regexp_matches(stoptime, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,6})?$') THEN try_cast(stoptime AS TIMESTAMP) WHEN regexp_matches(stoptime, '^\d{1,2}/\d{1,2}/\d{4} \d{2}:\d{2}:[0-5]\d$') THEN try_strptime(stoptime, '%m/%d/%Y %H:%M:%S') END) AS te FROM (SELECT DISTINCT ON (trip_id) * FROM trips)), a AS (SELECT DISTINCT trip_id, nullif(lower(trim(user_id, ' ')), '') AS u FROM ride_accounts),
  m AS (SELECT DISTINCT coalesce(usertype, '(none)') AS k, usertype, date_trunc('month', ts)::DATE AS month, u FROM t JOIN a USING (trip_id) WHERE ts IS NOT NULL AND u IS NOT NULL),
  g AS (SELECT k, usertype, month, count(*) AS riders FROM m GROUP BY ALL)
SELECT usertype, month, riders,
  (SELECT count(*) FROM m x JOIN m y USING (k, u) WHERE x.k = g.k AND x.month = g.month AND y.month = g.month - INTERVAL 1 MONTH) AS "returning",
  (SELECT count(*) FROM m y WHERE y.k = g.k AND y.month = g.month - INTERVAL 1 MONTH
     AND NOT EXISTS (FROM m x WHERE x.k = y.k AND x.u = y.u AND x.month = g.month)) AS lost FROM g
