SELECT CAST(len(products) AS INTEGER) AS size, count(*) AS baskets FROM baskets GROUP BY 1
