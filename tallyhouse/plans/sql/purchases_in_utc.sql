-- Sale times at UTC-03:00 moved to UTC.
SELECT purchase_id, extracted_at, sold_at, sold_at + INTERVAL 3 HOUR AS sold_at_utc FROM purchases
