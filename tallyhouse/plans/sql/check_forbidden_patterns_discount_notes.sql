-- Discount notes holding a forbidden pattern.
SELECT product_id, note FROM discount_rates WHERE coalesce(regexp_matches(note, '[`;.*+%$#@!?|]|(?i:alter|create|delete|drop|execute|insert|merge|update|union)'), false)
