-- The discount lookup with declared types.
SELECT CAST(product_id AS BIGINT) AS product_id, CAST(rate AS DOUBLE) AS rate, CAST(note AS VARCHAR) AS note FROM discount_rates
