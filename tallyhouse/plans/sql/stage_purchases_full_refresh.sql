-- Staged purchases rebuilt from the current source state.
WITH cur AS (
  SELECT * FROM purchases
  QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY purchase_id)
)
SELECT purchase_id, sold_at, shopper_id, seller_id, product_id, quantity, amount FROM cur
