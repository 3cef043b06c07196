WITH p AS (SELECT lower(trim(user_id, ' ')) AS user_id, purchased_at, purchase_id, purchase_amount
  FROM (SELECT DISTINCT ON (purchase_id) * FROM purchases) WHERE trim(user_id, ' ') <> ''),
gaps AS (SELECT *, CASE WHEN purchased_at < lag(purchased_at) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
  FROM p WINDOW w AS (PARTITION BY user_id ORDER BY purchased_at, purchase_id)),
visits AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY purchased_at, purchase_id) AS visit FROM gaps)
SELECT user_id, min(purchased_at) AS started_at, max(purchased_at) AS ended_at, count(*) AS purchases,
  CAST(coalesce(sum(purchase_amount), 0) AS BIGINT) AS amount_total FROM visits GROUP BY user_id, visit
