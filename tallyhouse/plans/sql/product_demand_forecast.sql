WITH latest AS (SELECT * FROM purchases QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY purchase_id)),
u AS (SELECT product_id, CAST(date_trunc('month', sold_at) AS DATE) AS sold_in, sum(quantity) AS units FROM latest
      WHERE product_id IS NOT NULL AND sold_at IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2),
asked AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2024-07-01', DATE '2025-02-01', INTERVAL 1 MONTH) r(m)),
p AS (SELECT product_id, month, min(sold_in) AS first FROM u, asked GROUP BY 1, 2 HAVING min(sold_in) < month)
SELECT p.product_id, p.month,
       greatest(0, coalesce(sum(units) FILTER (WHERE sold_in < p.month AND sold_in >= p.month - INTERVAL 24 MONTH), 0)
                / least(24, date_diff('month', any_value(first), p.month))) AS units_forecast,
       CASE WHEN p.month < DATE '2025-01-01'
            THEN CAST(coalesce(sum(units) FILTER (WHERE sold_in = p.month), 0) AS BIGINT) END AS units_sold
FROM p JOIN u USING (product_id) GROUP BY 1, 2
