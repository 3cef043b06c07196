WITH dp AS (SELECT DISTINCT ON (purchase_id) * FROM purchases), n AS (SELECT *, nullif(lower(trim(user_id, ' ')), '') AS uid FROM dp)
SELECT purchase_id, uid AS user_id, purchase_amount, purchased_at, channel,
  CASE WHEN uid IS NULL THEN 'missing_user' WHEN purchase_amount IS NULL THEN 'missing_amount' END AS reason FROM n
