-- Surplus copies between the incremental staged table and a full rebuild.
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
cur AS (SELECT * FROM purchases QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY purchase_id)),
signed AS (SELECT purchase_id, sold_at, shopper_id, seller_id, product_id, quantity, amount, 1 AS s FROM staged UNION ALL SELECT purchase_id, sold_at, shopper_id, seller_id, product_id, quantity, amount, -1 FROM cur),
d AS (SELECT purchase_id, sold_at, shopper_id, seller_id, product_id, quantity, amount, sum(s) AS d FROM signed GROUP BY ALL HAVING sum(s) <> 0)
SELECT CASE WHEN d > 0 THEN 'incremental_only' ELSE 'full_only' END AS side, purchase_id, sold_at, shopper_id, seller_id, product_id, quantity, amount
FROM d, range(CAST(abs(d) AS BIGINT)) AS copies(i)
