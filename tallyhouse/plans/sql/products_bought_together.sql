WITH latest AS (SELECT * FROM purchases QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY purchase_id)),
baskets AS (SELECT DISTINCT shopper_id, CAST(sold_at AS DATE) AS day, product_id FROM latest
            WHERE shopper_id IS NOT NULL AND sold_at IS NOT NULL AND product_id IS NOT NULL),
sizes AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       any_value(x.n) AS baskets_a, any_value(y.n) AS baskets_b
FROM baskets a JOIN baskets b ON a.shopper_id = b.shopper_id AND a.day = b.day AND a.product_id < b.product_id
JOIN sizes x ON x.product_id = a.product_id JOIN sizes y ON y.product_id = b.product_id
GROUP BY 1, 2
