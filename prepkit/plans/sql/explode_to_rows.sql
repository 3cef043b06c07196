SELECT user_id, unnest(products) AS products FROM baskets
