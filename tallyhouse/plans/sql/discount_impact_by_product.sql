-- Discounted products: list price, discounted price and reduction.
WITH x AS (
  SELECT p.product_id, p.list_price, d.rate,
         CAST((1 - CAST(round(CAST(d.rate AS DECIMAL(38,10)), 4) AS DECIMAL(10,4))) * p.list_price AS DECIMAL(25,6)) AS unit_price
  FROM products p JOIN discount_rates d ON d.product_id = p.product_id)
SELECT product_id, list_price, rate, unit_price, CAST(list_price - unit_price AS DECIMAL(26,6)) AS reduction FROM x
