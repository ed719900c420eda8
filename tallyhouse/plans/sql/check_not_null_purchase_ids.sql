-- Fact rows without purchase_id.
WITH cur AS (
  SELECT * FROM purchases
  QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY purchase_id)
)
SELECT purchase_id FROM cur WHERE purchase_id IS NULL
