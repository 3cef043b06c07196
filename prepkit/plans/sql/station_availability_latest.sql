WITH docs AS (SELECT response_id, fetched_at, body::JSON AS doc FROM api_responses WHERE url LIKE '%/v2/station_status.json%' AND http_status = 200 AND json_valid(body)), reports AS (SELECT response_id, fetched_at,
      try_cast(json_extract_string(s, '$.station_id') AS BIGINT) AS station_id,
      try_cast(json_extract_string(s, '$.num_bikes_available') AS BIGINT) AS bikes,
      try_cast(json_extract_string(s, '$.num_bikes_disabled') AS BIGINT) AS disabled,
      try_cast(json_extract_string(s, '$.num_docks_available') AS BIGINT) AS docks,
      try_cast(json_extract_string(s, '$.is_renting') AS BIGINT) = 1 AS is_renting,
      make_timestamp(try_cast(json_extract_string(s, '$.last_reported') AS BIGINT) * 1000000) AS last_reported,
      CASE WHEN json_extract(s, '$.vehicle_types_available') IS NOT NULL THEN
        (SELECT sum(try_cast(json_extract_string(v, '$.count') AS BIGINT)) FROM unnest(json_extract(s, '$.vehicle_types_available')::JSON[]) AS t(v)
          WHERE json_extract_string(v, '$.vehicle_type_id') = 'ebike') END AS ebikes
    FROM (SELECT response_id, fetched_at, unnest(json_extract(doc, '$.data.stations')::JSON[]) AS s FROM docs)),
  b AS (SELECT station_id, arg_max(struct_pack(bikes := bikes, docks := docks, lr := last_reported, fa := fetched_at),
          (last_reported IS NOT NULL, coalesce(last_reported, TIMESTAMP '1970-01-01'), fetched_at, response_id)) AS v FROM reports GROUP BY station_id)
SELECT s.station_id, s.station_name, v.bikes AS bikes, v.docks AS docks, v.lr AS last_reported, v.fa AS fetched_at FROM b JOIN stations s USING (station_id)
