-- List-price changes between consecutive catalogue copies holding a product.
WITH p AS (
  SELECT product_id, extracted_at, list_price AS new_price,
         lag(list_price) OVER w AS old_price, lag(extracted_at) OVER w AS previous_copy
  FROM product_extracts WINDOW w AS (PARTITION BY product_id ORDER BY extracted_at)
)
SELECT product_id, previous_copy, extracted_at, old_price, new_price,
       CASE WHEN old_price <> 0 THEN CAST(round((new_price - old_price) / old_price, 6) AS DOUBLE) END AS relative_change
FROM p WHERE previous_copy IS NOT NULL AND old_price IS DISTINCT FROM new_price
