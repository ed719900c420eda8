-- Sellers holding at least five percent of current purchases (exact shares).
WITH cur AS (
  SELECT * FROM purchases
  QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY purchase_id)
),
c AS (SELECT seller_id, count(*) AS n FROM cur GROUP BY 1)
SELECT seller_id, CAST(n AS DOUBLE) / (SELECT count(*) FROM cur) AS share FROM c
WHERE CAST(n AS DOUBLE) / (SELECT count(*) FROM cur) >= 0.05
