-- Distinct product names of the product master, most frequent first.
WITH pm AS (
  SELECT p.product_id, trim(p.product_name, ' ') AS product_name,
         CASE WHEN d.product_id IS NULL THEN CAST(p.list_price AS DECIMAL(25,6))
              ELSE CAST((1 - CAST(round(CAST(d.rate AS DECIMAL(38,10)), 4) AS DECIMAL(10,4))) * p.list_price AS DECIMAL(25,6)) END AS unit_price
  FROM products p LEFT JOIN discount_rates d ON d.product_id = p.product_id
),
c AS (SELECT product_name, count(*) AS n FROM pm WHERE product_name IS NOT NULL GROUP BY 1)
SELECT product_name, n, CAST(row_number() OVER (ORDER BY n DESC, product_name) AS INTEGER) AS position FROM c
