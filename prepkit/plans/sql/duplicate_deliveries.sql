WITH d AS (SELECT delivery_id, file_name, delivered_at, content FROM inbox_files WHERE length > 0),
  f AS (SELECT content, arg_min(delivery_id, (delivered_at, delivery_id)) AS first_delivery_id FROM d GROUP BY content)
SELECT d.delivery_id, d.file_name, f.first_delivery_id FROM d JOIN f USING (content) WHERE d.delivery_id <> f.first_delivery_id
