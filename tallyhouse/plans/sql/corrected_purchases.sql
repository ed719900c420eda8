-- Purchases sent in several extractions, with their count of distinct values.
SELECT purchase_id, count(DISTINCT extracted_at) AS versions, min(extracted_at) AS first_seen, max(extracted_at) AS last_seen,
       count(DISTINCT struct_pack(sold_at, shopper_id, seller_id, product_id, quantity, amount)) AS distinct_values
FROM purchases GROUP BY 1 HAVING count(DISTINCT extracted_at) > 1
