WITH s AS (SELECT nullif(lower(trim(user_id, ' ')), '') AS u, date_trunc('month', min(updated_at))::DATE AS signup_month FROM user_accounts GROUP BY 1),
  b AS (SELECT DISTINCT nullif(lower(trim(user_id, ' ')), '') AS u, date_trunc('month', purchased_at)::DATE AS purchase_month FROM purchases),
  c AS (SELECT signup_month, count(*) AS customers FROM s WHERE u IS NOT NULL GROUP BY 1)
SELECT signup_month, purchase_month, any_value(customers) AS customers, count(*) AS buyers, count(*) / any_value(customers) AS share
FROM s JOIN b USING (u) JOIN c USING (signup_month) WHERE purchase_month > signup_month GROUP BY 1, 2
