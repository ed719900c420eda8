-- The ten shopper keys with most revenue.
WITH cur AS (
  SELECT * FROM purchases
  QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY purchase_id)
),
g AS (SELECT shopper_id, sum(amount) AS revenue FROM cur GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, shopper_id ASC NULLS LAST) AS INTEGER) AS rank, shopper_id, revenue
FROM g ORDER BY revenue DESC, shopper_id ASC NULLS LAST LIMIT 10
