WITH p AS (SELECT product_id, trim(product_name, ' ') AS product_name, CAST(list_price AS DECIMAL(25,6)) AS price,
                  list_price FROM products),
d AS (SELECT product_id, max(rate) AS rate FROM discount_rates WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1),
changed AS (
  SELECT p.product_id, product_name, price AS old,
         CAST((1 - CAST(round(CAST(rate AS DECIMAL(38,10)), 4) AS DECIMAL(10,4))) * list_price AS DECIMAL(25,6)) AS new
  FROM p JOIN d USING (product_id))
SELECT p.product_id, p.product_name, price AS unit_price, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS valid_from,
       CASE WHEN c.product_id IS NOT NULL THEN TIMESTAMPTZ '2025-01-02 00:00:00+00' END AS valid_to
FROM p LEFT JOIN changed c ON c.product_id = p.product_id AND old IS DISTINCT FROM new
UNION ALL
SELECT product_id, product_name, new, TIMESTAMPTZ '2025-01-02 00:00:00+00', NULL FROM changed WHERE old IS DISTINCT FROM new
