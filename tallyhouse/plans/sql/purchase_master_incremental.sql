-- The purchase fact after one incremental run per batch.
WITH bm AS (SELECT extracted_at, max(sold_at) AS bmax, count(*) AS batch_rows FROM purchases GROUP BY 1),
marks AS (
  SELECT extracted_at, batch_rows, row_number() OVER (ORDER BY extracted_at) AS k,
         max(bmax) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM bm
),
intake AS (
  SELECT p.*, m.k, m.mark, coalesce(m.k = 1 OR m.mark IS NULL OR p.sold_at >= m.mark, false) AS taken
  FROM purchases p JOIN marks m USING (extracted_at)
),
staged AS (SELECT * FROM intake WHERE taken QUALIFY k = max(k) OVER (PARTITION BY purchase_id)),
keymax AS (SELECT purchase_id, max(k) AS j, max(sold_at) AS ms FROM staged GROUP BY 1),
kstar AS (
  SELECT km.purchase_id, max(m.k) AS kstar FROM keymax km
  JOIN marks m ON m.k >= km.j AND (m.k = 1 OR m.mark IS NULL OR km.ms >= m.mark)
  GROUP BY 1
),
final AS (
  SELECT s.*, m2.extracted_at AS run_at FROM staged s
  JOIN kstar ks USING (purchase_id) JOIN marks m2 ON m2.k = ks.kstar
  WHERE ks.kstar = 1 OR m2.mark IS NULL OR s.sold_at >= m2.mark
)
SELECT f.purchase_id, f.sold_at, trim(sh.shopper_name, ' ') AS shopper_name,
       trim(se.seller_name, ' ') AS seller_name, se.seller_id, pr.product_id,
       trim(pr.product_name, ' ') AS product_name, pr.list_price AS unit_price, f.quantity, f.amount,
       CAST(f.run_at AS TIMESTAMP) AS inserted_at, CAST(f.run_at AS TIMESTAMP) AS updated_at
FROM final f
LEFT JOIN shoppers sh ON sh.shopper_id = f.shopper_id
LEFT JOIN sellers se ON se.seller_id = f.seller_id
LEFT JOIN products pr ON pr.product_id = f.product_id
