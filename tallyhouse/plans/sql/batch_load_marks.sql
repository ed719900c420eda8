-- Per run: the high-water mark used and the rows taken or skipped.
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
SELECT extracted_at, mark, count(*) AS batch_rows, count(*) FILTER (WHERE taken) AS taken,
       count(*) FILTER (WHERE NOT taken AND sold_at IS NOT NULL) AS late,
       count(*) FILTER (WHERE NOT taken AND sold_at IS NULL) AS null_dated
FROM intake GROUP BY extracted_at, mark
