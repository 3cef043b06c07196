WITH r AS (SELECT fetched_at, unnest(json_extract(body::JSON, '$.data.stations')::JSON[]) AS s FROM api_responses
    WHERE url LIKE '%/v2/station_status.json%' AND http_status = 200 AND json_valid(body))
SELECT try_cast(s ->> '$.station_id' AS BIGINT) AS station_id, hour(fetched_at)::INT AS hour, count(*) AS reports,
  count(*) FILTER (WHERE try_cast(s ->> '$.num_docks_available' AS BIGINT) = 0) AS full_reports, full_reports / count(*) AS full_share FROM r GROUP BY 1, 2
