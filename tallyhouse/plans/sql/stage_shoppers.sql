-- Staged shoppers.
SELECT shopper_id, trim(shopper_name, ' ') AS shopper_name FROM shoppers
