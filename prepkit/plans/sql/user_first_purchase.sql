WITH dp AS (SELECT DISTINCT ON (purchase_id) * FROM purchases)
SELECT user_id, arg_min(purchase_id, (purchased_at, purchase_id)) AS first_purchase_id, min(purchased_at) AS first_purchased_at,
  arg_min(struct_pack(a := purchase_amount), (purchased_at, purchase_id)).a AS first_amount, count(*) AS purchases
FROM dp WHERE user_id IS NOT NULL GROUP BY user_id
