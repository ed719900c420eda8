-- Trimmed seller names held by several staff numbers.
SELECT trim(seller_name, ' ') AS seller_name, count(DISTINCT seller_id) AS ids
FROM sellers WHERE seller_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT seller_id) > 1
