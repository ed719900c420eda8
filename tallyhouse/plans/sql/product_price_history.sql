-- Price history: a version opens at each copy where list_price differs from the previous copy.
WITH e AS (
  SELECT product_id, extracted_at, trim(product_name, ' ') AS product_name, list_price,
         lag(list_price) OVER w AS prev_price, row_number() OVER w AS rn
  FROM product_extracts WINDOW w AS (PARTITION BY product_id ORDER BY extracted_at)
),
starts AS (SELECT * FROM e WHERE rn = 1 OR prev_price IS DISTINCT FROM list_price)
SELECT product_id, product_name, list_price, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY product_id ORDER BY extracted_at) AS valid_to
FROM starts
