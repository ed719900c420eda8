-- Source rows no incremental run took.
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
staged AS (SELECT * FROM intake WHERE taken QUALIFY k = max(k) OVER (PARTITION BY purchase_id))
SELECT i.purchase_id, i.extracted_at, i.sold_at,
       CASE WHEN i.sold_at IS NULL THEN 'null_date' ELSE 'late' END AS reason,
       EXISTS (SELECT 1 FROM staged s WHERE s.purchase_id = i.purchase_id) AS key_loaded
FROM intake i WHERE NOT i.taken
