-- Current purchases whose keys have no dimension row.
WITH cur AS (
  SELECT * FROM purchases
  QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY purchase_id)
),
orph AS (
  SELECT purchase_id, 'shopper_id' AS "column", shopper_id AS value FROM cur c
   WHERE shopper_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.shopper_id = c.shopper_id)
  UNION ALL
  SELECT purchase_id, 'seller_id', seller_id FROM cur c
   WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = c.seller_id)
  UNION ALL
  SELECT purchase_id, 'product_id', product_id FROM cur c
   WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
)
SELECT * FROM orph
