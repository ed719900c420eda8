-- Row counts of every relation built by one warehouse run.
WITH cur AS (
  SELECT * FROM purchases
  QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY purchase_id)
),
fact AS (
  SELECT c.purchase_id, c.sold_at, trim(sh.shopper_name, ' ') AS shopper_name,
         trim(se.seller_name, ' ') AS seller_name, se.seller_id, pr.product_id,
         trim(pr.product_name, ' ') AS product_name, pr.list_price AS unit_price,
         c.quantity, c.amount
  FROM cur c
  LEFT JOIN shoppers sh ON sh.shopper_id = c.shopper_id
  LEFT JOIN sellers se ON se.seller_id = c.seller_id
  LEFT JOIN products pr ON pr.product_id = c.product_id
), pm AS (
  SELECT p.product_id, trim(p.product_name, ' ') AS product_name,
         CASE WHEN d.product_id IS NULL THEN CAST(p.list_price AS DECIMAL(25,6))
              ELSE CAST((1 - CAST(round(CAST(d.rate AS DECIMAL(38,10)), 4) AS DECIMAL(10,4))) * p.list_price AS DECIMAL(25,6)) END AS unit_price
  FROM products p LEFT JOIN discount_rates d ON d.product_id = p.product_id
)
SELECT 'staged_shoppers' AS relation, (SELECT count(*) FROM shoppers) AS rows
UNION ALL SELECT 'staged_sellers', (SELECT count(*) FROM sellers)
UNION ALL SELECT 'staged_products', (SELECT count(*) FROM products)
UNION ALL SELECT 'staged_purchases', (SELECT count(*) FROM cur)
UNION ALL SELECT 'product_master', (SELECT count(*) FROM pm)
UNION ALL SELECT 'purchase_master', (SELECT count(*) FROM fact)
UNION ALL SELECT 'top3_report', (SELECT least(3, count(*)) FROM (SELECT DISTINCT seller_id, seller_name FROM fact))
UNION ALL SELECT 'seller_product_matrix', (SELECT count(*) FROM (SELECT DISTINCT seller_name FROM fact))
