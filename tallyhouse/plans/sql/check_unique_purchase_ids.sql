-- purchase_id values repeated in the fact.
WITH cur AS (
  SELECT * FROM purchases
  QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY purchase_id)
)
SELECT purchase_id AS value, count(*) AS n FROM cur WHERE purchase_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
