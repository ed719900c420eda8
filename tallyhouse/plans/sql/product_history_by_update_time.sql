-- History where an updated_at later than the start of the open version opens the next one.
WITH numbered AS (
  SELECT product_id, extracted_at, trim(product_name, ' ') AS product_name, list_price, updated_at,
         row_number() OVER (PARTITION BY product_id ORDER BY extracted_at) AS rn
  FROM product_extracts
),
e AS (
  SELECT *, CASE WHEN rn = 1 THEN coalesce(updated_at, extracted_at) ELSE updated_at END AS valid_from
  FROM numbered
),
starts AS (
  SELECT * FROM e QUALIFY rn = 1 OR valid_from > max(valid_from) OVER (
    PARTITION BY product_id ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT product_id, product_name, list_price, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY extracted_at) AS valid_to, updated_at
FROM starts
