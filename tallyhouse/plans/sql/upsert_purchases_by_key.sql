-- One row per purchase_id: its row from the latest delivery that merged cleanly.
-- A delivery holding two different rows for one purchase_id is rejected whole.
WITH rows AS (SELECT DISTINCT * FROM purchases),
bad AS (SELECT DISTINCT extracted_at FROM rows GROUP BY extracted_at, purchase_id HAVING count(*) > 1),
ok AS (SELECT * FROM rows WHERE extracted_at NOT IN (SELECT extracted_at FROM bad))
SELECT purchase_id, sold_at, shopper_id, seller_id, product_id, quantity, amount FROM ok
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY purchase_id)
