WITH s AS (SELECT basket_id, list_sort(list_distinct(list_filter(list_transform(products, lambda x: upper(trim(x, ' '))), lambda x: x IS NOT NULL AND x <> ''))) AS items FROM baskets),
  e AS (SELECT basket_id, generate_subscripts(items, 1) AS i, unnest(items) AS a, items FROM s),
  p AS (SELECT basket_id, a AS product_a, unnest(items[i + 1:]) AS product_b FROM e)
SELECT product_a, product_b, count(*) AS baskets FROM p GROUP BY ALL
