SELECT user_id FROM purchases GROUP BY user_id
HAVING count(*) > 3 AND sum(purchase_amount) > 1000 ORDER BY user_id NULLS FIRST
