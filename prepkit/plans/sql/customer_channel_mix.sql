WITH dp AS (SELECT DISTINCT ON (purchase_id) * FROM purchases),
  n AS (SELECT nullif(lower(trim(user_id, ' ')), '') AS uid, purchase_amount AS amt,
          CASE WHEN channel IN ('web', 'app', 'store') THEN channel ELSE 'other' END AS ch FROM dp)
SELECT uid AS user_id, count(*) AS purchases, CAST(coalesce(sum(amt), 0) AS BIGINT) AS amount_total,
  CAST(coalesce(sum(amt) FILTER (WHERE ch = 'web'), 0) AS BIGINT) AS web_amount,
  CAST(coalesce(sum(amt) FILTER (WHERE ch = 'app'), 0) AS BIGINT) AS app_amount,
  CAST(coalesce(sum(amt) FILTER (WHERE ch = 'store'), 0) AS BIGINT) AS store_amount,
  CAST(coalesce(sum(amt) FILTER (WHERE ch = 'other'), 0) AS BIGINT) AS other_amount
FROM n WHERE uid IS NOT NULL GROUP BY uid
