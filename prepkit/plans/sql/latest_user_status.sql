WITH latest AS (SELECT user_id, arg_max(struct_pack(status := status, name := name, email := email, updated_at := updated_at),
                 (updated_at, status IS NOT NULL, coalesce(status, ''), name IS NOT NULL, coalesce(name, ''), email IS NOT NULL, coalesce(email, ''))) AS v
               FROM user_accounts GROUP BY user_id) SELECT user_id, v.name AS name, v.status AS status, v.email AS email, v.updated_at AS updated_at FROM latest
