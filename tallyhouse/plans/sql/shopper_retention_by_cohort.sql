WITH latest AS (SELECT * FROM purchases QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY purchase_id)),
active AS (SELECT DISTINCT shopper_id, CAST(date_trunc('month', sold_at) AS DATE) AS month
           FROM latest WHERE shopper_id IS NOT NULL AND sold_at IS NOT NULL),
firsts AS (SELECT shopper_id, min(month) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after,
       count(DISTINCT shopper_id) AS shoppers, any_value(cohort_size) AS cohort_size
FROM active JOIN firsts USING (shopper_id) JOIN sizes USING (cohort) GROUP BY 1, 2
