WITH dp AS (SELECT DISTINCT ON (purchase_id) * FROM purchases)
SELECT CAST(purchased_at AS DATE) AS day, channel, count(*) AS purchases, count(*) FILTER (WHERE purchase_amount < 0) AS refunds,
  CAST(coalesce(sum(purchase_amount), 0) AS BIGINT) AS amount_total FROM dp GROUP BY ALL
