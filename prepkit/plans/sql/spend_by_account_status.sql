WITH dp AS (SELECT DISTINCT ON (purchase_id) * FROM purchases), latest AS (SELECT user_id, arg_max(struct_pack(status := status, name := name, email := email, updated_at := updated_at),
                 (updated_at, status IS NOT NULL, coalesce(status, ''), name IS NOT NULL, coalesce(name, ''), email IS NOT NULL, coalesce(email, ''))) AS v
               FROM user_accounts GROUP BY user_id),
  j AS (SELECT dp.*, l.user_id AS known, l.v.status AS st FROM dp LEFT JOIN latest l ON dp.user_id = l.user_id)
SELECT CASE WHEN user_id IS NULL OR known IS NULL THEN 'unknown' WHEN st IS NULL THEN 'none' ELSE st END AS status_group,
  count(DISTINCT user_id) AS buyers, count(*) AS purchases, CAST(coalesce(sum(purchase_amount), 0) AS BIGINT) AS amount_total
FROM j GROUP BY 1
