WITH latest AS (SELECT * FROM purchases QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY purchase_id)),
s AS (SELECT shopper_id, CAST(max(sold_at) AS DATE) AS last_sold_on, count(DISTINCT purchase_id) AS purchases,
             CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
      FROM latest WHERE shopper_id IS NOT NULL AND sold_at IS NOT NULL GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_sold_on) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS money
FROM s
