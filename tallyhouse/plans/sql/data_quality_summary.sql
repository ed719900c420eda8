-- Every check with its violation count and status.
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
), pm AS (
  SELECT p.product_id, trim(p.product_name, ' ') AS product_name,
         CASE WHEN d.product_id IS NULL THEN CAST(p.list_price AS DECIMAL(25,6))
              ELSE CAST((1 - CAST(round(CAST(d.rate AS DECIMAL(38,10)), 4) AS DECIMAL(10,4))) * p.list_price AS DECIMAL(25,6)) END AS unit_price
  FROM products p LEFT JOIN discount_rates d ON d.product_id = p.product_id
), fresh_in AS (
  SELECT max(sold_at) AS newest_local FROM purchases
  WHERE sold_at >= make_timestamp(year((SELECT CAST(max(extracted_at) AS TIMESTAMP) FROM purchases) - INTERVAL 3 HOUR), 1, 1, 0, 0, 0)
),
fresh AS (
  SELECT newest_local + INTERVAL 3 HOUR AS newest,
         CAST(epoch((SELECT CAST(max(extracted_at) AS TIMESTAMP) FROM purchases)) - epoch(newest_local + INTERVAL 3 HOUR) AS BIGINT) AS age_seconds
  FROM fresh_in
),
graded AS (
  SELECT newest, age_seconds,
         CASE WHEN newest IS NULL THEN 'error' WHEN age_seconds <= 86400 THEN 'pass'
              WHEN age_seconds <= 365 * 86400 THEN 'warn' ELSE 'error' END AS status
  FROM fresh
),
counts AS (
  SELECT 'check_unique_purchase_ids' AS check_name, 'error' AS severity,
         (SELECT count(*) FROM (SELECT purchase_id FROM cur WHERE purchase_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations, NULL AS grade
  UNION ALL SELECT 'check_not_null_purchase_ids', 'error', (SELECT count(*) FROM cur WHERE purchase_id IS NULL), NULL
  UNION ALL SELECT 'check_unique_shopper_ids', 'error', (SELECT count(*) FROM (SELECT shopper_id FROM shoppers WHERE shopper_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)), NULL
  UNION ALL SELECT 'check_not_null_shopper_ids', 'error', (SELECT count(*) FROM shoppers WHERE shopper_id IS NULL), NULL
  UNION ALL SELECT 'check_unique_discount_products', 'error', (SELECT count(*) FROM (SELECT product_id FROM discount_rates WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)), NULL
  UNION ALL SELECT 'check_forbidden_patterns_discount_product_ids', 'error', (SELECT count(*) FROM discount_rates WHERE coalesce(regexp_matches(CAST(product_id AS VARCHAR), '[`;.*+%$#@!?|]|(?i:alter|create|delete|drop|execute|insert|merge|update|union)'), false)), NULL
  UNION ALL SELECT 'check_forbidden_patterns_discount_notes', 'error', (SELECT count(*) FROM discount_rates WHERE coalesce(regexp_matches(note, '[`;.*+%$#@!?|]|(?i:alter|create|delete|drop|execute|insert|merge|update|union)'), false)), NULL
  UNION ALL SELECT 'check_low_price_products', 'warn', (SELECT count(*) FROM pm WHERE unit_price <= 100.00), NULL
  UNION ALL SELECT 'orphan_purchases', 'error', (SELECT count(*) FROM orph), NULL
  UNION ALL SELECT 'purchases_freshness', 'error', (SELECT CASE WHEN status = 'pass' THEN 0 ELSE 1 END FROM graded), (SELECT status FROM graded)
)
SELECT check_name, severity, CAST(violations AS BIGINT) AS violations,
       CASE WHEN violations = 0 THEN 'pass' WHEN severity = 'warn' OR grade = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM counts
