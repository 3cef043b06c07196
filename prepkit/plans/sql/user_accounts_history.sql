SELECT user_id, name, status, email, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS valid_to
FROM (SELECT * FROM user_accounts QUALIFY row_number() OVER (PARTITION BY user_id, updated_at
  ORDER BY status DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST) = 1)
