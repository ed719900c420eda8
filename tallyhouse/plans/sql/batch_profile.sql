-- Profile of each delivered batch.
SELECT extracted_at, count(*) AS rows, count(DISTINCT purchase_id) AS distinct_ids,
       count(*) FILTER (WHERE sold_at IS NULL) AS null_dates, min(sold_at) AS first_sold, max(sold_at) AS last_sold
FROM purchases GROUP BY 1
