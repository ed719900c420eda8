-- Unknown shopper keys of the current purchases, numbered after the largest stored shopper_id.
WITH cur AS (
  SELECT * FROM purchases
  QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY purchase_id)
),
unknown AS (
  SELECT DISTINCT shopper_id AS source_shopper_id FROM cur c
  WHERE shopper_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.shopper_id = c.shopper_id)
)
SELECT CAST((SELECT coalesce(max(shopper_id), 0) FROM shoppers) + row_number() OVER (ORDER BY source_shopper_id) AS BIGINT) AS shopper_id,
       source_shopper_id, CAST(NULL AS VARCHAR) AS shopper_name
FROM unknown
