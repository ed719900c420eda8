-- Distinct product names equal after lower-casing.
WITH n AS (SELECT DISTINCT trim(product_name, ' ') AS product_name FROM products WHERE product_name IS NOT NULL)
SELECT lower(product_name) AS folded, count(*) AS variants FROM n GROUP BY 1 HAVING count(*) > 1
