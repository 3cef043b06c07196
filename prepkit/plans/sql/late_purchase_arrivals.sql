WITH o AS (SELECT purchase_id, purchased_at, row_number() OVER () AS pos FROM purchases),
  h AS (SELECT *, max(purchased_at) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM o)
SELECT purchase_id, purchased_at, epoch_us(high - purchased_at) / 1e6 AS lateness_seconds FROM h
WHERE epoch_us(high - purchased_at) / 1e6 > 3600
