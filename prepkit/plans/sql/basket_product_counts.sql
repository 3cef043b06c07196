WITH e AS (SELECT basket_id, unnest(list_filter(list_transform(products, lambda x: upper(trim(x, ' '))), lambda x: x IS NOT NULL AND x <> '')) AS product FROM baskets)
SELECT product, count(*) AS occurrences, count(DISTINCT basket_id) AS baskets FROM e GROUP BY product
