WITH a AS (SELECT nullif(lower(trim(user_id, ' ')), '') AS u, status FROM user_accounts QUALIFY row_number() OVER (PARTITION BY nullif(lower(trim(user_id, ' ')), '') ORDER BY updated_at DESC, status DESC NULLS LAST) = 1),
  b AS (SELECT nullif(lower(trim(user_id, ' ')), '') AS u, count(*) AS purchases, coalesce(sum(purchase_amount), 0)::BIGINT AS amount_total FROM (SELECT DISTINCT ON (purchase_id) * FROM purchases) GROUP BY 1),
  c AS (SELECT nullif(lower(trim(user_id, ' ')), '') AS u, count(DISTINCT basket_id) AS baskets FROM baskets GROUP BY 1),
  d AS (SELECT nullif(lower(trim(user_id, ' ')), '') AS u, count(DISTINCT trip_id) AS rides FROM ride_accounts WHERE trip_id IN (SELECT trip_id FROM trips) GROUP BY 1),
  ids AS (SELECT u FROM a UNION SELECT u FROM b UNION SELECT u FROM c UNION SELECT u FROM d)
SELECT u AS user_id, status, coalesce(purchases, 0) AS purchases, coalesce(amount_total, 0) AS amount_total, coalesce(baskets, 0) AS baskets, coalesce(rides, 0) AS rides
FROM ids LEFT JOIN a USING (u) LEFT JOIN b USING (u) LEFT JOIN c USING (u) LEFT JOIN d USING (u) WHERE u IS NOT NULL
