-- Revenue and purchase count per sale date.
WITH cur AS (
  SELECT * FROM purchases
  QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY purchase_id)
)
SELECT CAST(sold_at AS DATE) AS sale_date, sum(amount) AS revenue, count(*) AS purchases
FROM cur GROUP BY 1
