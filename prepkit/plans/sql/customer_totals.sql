SELECT user_id, count(*) AS txn_count, CAST(sum(purchase_amount) AS BIGINT) AS total_purchase FROM purchases GROUP BY user_id
