SELECT response_id, url, fetched_at,
  CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status <> 200 THEN 'http_error'
       WHEN body IS NULL OR trim(regexp_replace(body, '\s', ' ', 'g')) = '' THEN 'empty_body'
       WHEN NOT json_valid(body) THEN 'invalid_json' END AS reason
FROM api_responses WHERE http_status IS NULL OR http_status <> 200 OR body IS NULL OR trim(regexp_replace(body, '\s', ' ', 'g')) = '' OR NOT json_valid(body)
