-- Staged shoppers without shopper_id.
SELECT shopper_id FROM shoppers WHERE shopper_id IS NULL
