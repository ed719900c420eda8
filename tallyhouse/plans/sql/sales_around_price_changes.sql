WITH latest AS (SELECT * FROM purchases QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY purchase_id)),
priced AS (SELECT product_id, extracted_at AS changed_at, list_price AS new_price,
                  lag(list_price) OVER (PARTITION BY product_id ORDER BY extracted_at) AS old_price
           FROM product_extracts)
SELECT c.product_id, changed_at, old_price, new_price,
       count(*) FILTER (sold_at < changed_at) AS purchases_before,
       CAST(coalesce(sum(quantity) FILTER (sold_at < changed_at), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(amount) FILTER (sold_at < changed_at), 0) AS DECIMAL(28,2)) AS revenue_before,
       count(*) FILTER (sold_at >= changed_at) AS purchases_after,
       CAST(coalesce(sum(quantity) FILTER (sold_at >= changed_at), 0) AS BIGINT) AS units_after,
       CAST(coalesce(sum(amount) FILTER (sold_at >= changed_at), 0) AS DECIMAL(28,2)) AS revenue_after
FROM priced c LEFT JOIN latest s ON s.product_id = c.product_id
     AND sold_at >= changed_at - INTERVAL 90 DAY AND sold_at < changed_at + INTERVAL 90 DAY
WHERE old_price <> new_price GROUP BY ALL
