WITH dp AS (SELECT DISTINCT ON (purchase_id) * FROM purchases),
  t AS (SELECT user_id, CAST(sum(purchase_amount) AS BIGINT) AS total FROM dp WHERE user_id IS NOT NULL GROUP BY user_id HAVING sum(purchase_amount) IS NOT NULL),
  r AS (SELECT *, CAST(rank() OVER (ORDER BY total DESC) AS INTEGER) AS spend_rank FROM t)
SELECT * FROM r WHERE spend_rank <= 100
