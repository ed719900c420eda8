-- Stored rows after each batch replaced the months it touches.
WITH b AS (SELECT *, date_trunc('month', sold_at) AS m FROM purchases),
last AS (SELECT m, max(extracted_at) AS e FROM b WHERE m IS NOT NULL GROUP BY m)
SELECT purchase_id, sold_at, shopper_id, seller_id, product_id, quantity, amount FROM b JOIN last ON b.m = last.m AND b.extracted_at = last.e
UNION ALL
SELECT purchase_id, sold_at, shopper_id, seller_id, product_id, quantity, amount FROM b WHERE sold_at IS NULL
