-- Products no current purchase refers to.
WITH cur AS (
  SELECT * FROM purchases
  QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY purchase_id)
)
SELECT p.product_id, trim(p.product_name, ' ') AS product_name, p.list_price
FROM products p WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.product_id = p.product_id)
