-- The top-three report with its row count.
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
),
g AS (SELECT seller_id, seller_name, sum(amount) AS revenue FROM fact GROUP BY ALL),
top3 AS (SELECT seller_id, seller_name, revenue FROM g
         ORDER BY revenue DESC, seller_id ASC NULLS LAST, seller_name ASC NULLS LAST LIMIT 3)
SELECT seller_id, seller_name, revenue, (SELECT count(*) FROM top3) AS record_count FROM top3
