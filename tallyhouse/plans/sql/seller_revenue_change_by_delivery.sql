WITH deliveries AS (SELECT extracted_at, max(sold_at) AS newest FROM purchases GROUP BY 1),
known AS (SELECT p.purchase_id, p.extracted_at, p.sold_at, p.amount, s.seller_id
          FROM purchases p LEFT JOIN sellers s USING (seller_id)),
sent AS (SELECT DISTINCT purchase_id, extracted_at FROM purchases),
resent AS (SELECT n.purchase_id, n.extracted_at, max(o.extracted_at) AS replaced
           FROM sent n JOIN sent o ON o.purchase_id = n.purchase_id AND o.extracted_at < n.extracted_at GROUP BY 1, 2),
moves AS (
  SELECT r.extracted_at, k.seller_id, k.amount AS corrected, 0 AS late
  FROM resent r JOIN known k ON k.purchase_id = r.purchase_id AND k.extracted_at = r.extracted_at
  UNION ALL
  SELECT r.extracted_at, k.seller_id, -k.amount, 0
  FROM resent r JOIN known k ON k.purchase_id = r.purchase_id AND k.extracted_at = r.replaced
  UNION ALL
  SELECT k.extracted_at, k.seller_id, 0, k.amount FROM known k ANTI JOIN resent USING (purchase_id, extracted_at)
  WHERE k.sold_at < (SELECT max(newest) FROM deliveries d WHERE d.extracted_at < k.extracted_at))
SELECT extracted_at, seller_id, CAST(sum(corrected) AS DECIMAL(28,2)) AS corrected,
       CAST(sum(late) AS DECIMAL(28,2)) AS late
FROM moves GROUP BY 1, 2
