-- product_id values repeated in the discount lookup.
SELECT product_id AS value, count(*) AS n FROM discount_rates WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
