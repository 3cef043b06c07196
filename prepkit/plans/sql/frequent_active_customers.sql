WITH f AS (SELECT user_id, count(*) AS txn_count, CAST(sum(purchase_amount) AS BIGINT) AS total_purchase
      FROM purchases WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 3 AND sum(purchase_amount) > 1000),
  m AS (SELECT user_id, max(updated_at) AS mu FROM user_accounts GROUP BY user_id),
  act AS (SELECT DISTINCT a.user_id FROM user_accounts a JOIN m ON a.user_id = m.user_id AND a.updated_at = m.mu WHERE a.status = 'active')
SELECT f.* FROM f JOIN act USING (user_id)
