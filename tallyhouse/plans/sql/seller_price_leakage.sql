-- Per seller: charged revenue against quantity times the list price in force.
WITH cur AS (
  SELECT * FROM purchases
  QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY purchase_id)
),
pi AS (
  SELECT product_id, extracted_at AS price_as_of, list_price AS price_in_force,
         lead(extracted_at) OVER (PARTITION BY product_id ORDER BY extracted_at) AS valid_to
  FROM product_extracts
),
x AS (
  SELECT c.seller_id, c.amount, CAST(c.quantity * pi.price_in_force AS DECIMAL(28,2)) AS expected
  FROM cur c JOIN pi ON pi.product_id = c.product_id AND c.sold_at >= pi.price_as_of
       AND (pi.valid_to IS NULL OR c.sold_at < pi.valid_to)
  WHERE c.quantity IS NOT NULL
)
SELECT seller_id, count(*) AS purchases, sum(amount) AS charged, sum(expected) AS expected,
       count(*) FILTER (WHERE expected <> amount) AS mismatched,
       CAST(sum(expected) - sum(amount) AS DECIMAL(38,2)) AS leakage
FROM x GROUP BY seller_id
