-- Product master rows at or below the minimum price.
WITH pm AS (
  SELECT p.product_id, trim(p.product_name, ' ') AS product_name,
         CASE WHEN d.product_id IS NULL THEN CAST(p.list_price AS DECIMAL(25,6))
              ELSE CAST((1 - CAST(round(CAST(d.rate AS DECIMAL(38,10)), 4) AS DECIMAL(10,4))) * p.list_price AS DECIMAL(25,6)) END AS unit_price
  FROM products p LEFT JOIN discount_rates d ON d.product_id = p.product_id
)
SELECT product_id, unit_price, (SELECT CAST(max(extracted_at) AS TIMESTAMP) FROM purchases) AS checked_at FROM pm WHERE unit_price <= 100.00
