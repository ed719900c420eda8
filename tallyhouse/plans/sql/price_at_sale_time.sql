-- Each current purchase with the list price in force on its sale date.
WITH cur AS (
  SELECT * FROM purchases
  QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY purchase_id)
), pi AS (
  SELECT product_id, extracted_at AS price_as_of, list_price AS price_in_force,
         lead(extracted_at) OVER (PARTITION BY product_id ORDER BY extracted_at) AS valid_to
  FROM product_extracts
)
SELECT c.purchase_id, c.sold_at, c.product_id, c.quantity, c.amount, pi.price_in_force, pi.price_as_of
FROM cur c LEFT JOIN pi ON pi.product_id = c.product_id AND c.sold_at >= pi.price_as_of
     AND (pi.valid_to IS NULL OR c.sold_at < pi.valid_to)
