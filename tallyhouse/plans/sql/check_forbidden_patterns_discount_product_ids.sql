-- Discount product ids holding a forbidden pattern as text.
SELECT product_id FROM discount_rates WHERE coalesce(regexp_matches(CAST(product_id AS VARCHAR), '[`;.*+%$#@!?|]|(?i:alter|create|delete|drop|execute|insert|merge|update|union)'), false)
