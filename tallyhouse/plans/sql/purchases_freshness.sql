-- Age of the newest sale this year, graded.
WITH fresh_in AS (
  SELECT max(sold_at) AS newest_local FROM purchases
  WHERE sold_at >= make_timestamp(year((SELECT CAST(max(extracted_at) AS TIMESTAMP) FROM purchases) - INTERVAL 3 HOUR), 1, 1, 0, 0, 0)
),
fresh AS (
  SELECT newest_local + INTERVAL 3 HOUR AS newest,
         CAST(epoch((SELECT CAST(max(extracted_at) AS TIMESTAMP) FROM purchases)) - epoch(newest_local + INTERVAL 3 HOUR) AS BIGINT) AS age_seconds
  FROM fresh_in
),
graded AS (
  SELECT newest, age_seconds,
         CASE WHEN newest IS NULL THEN 'error' WHEN age_seconds <= 86400 THEN 'pass'
              WHEN age_seconds <= 365 * 86400 THEN 'warn' ELSE 'error' END AS status
  FROM fresh
)
SELECT * FROM graded
