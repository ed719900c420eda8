-- Rows delivered more than once, identical in every column.
SELECT purchase_id, sold_at, shopper_id, seller_id, product_id, quantity, amount, extracted_at, count(*) AS n
FROM purchases GROUP BY ALL HAVING count(*) > 1
