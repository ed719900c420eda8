-- shopper_id values repeated in the staged shoppers.
SELECT shopper_id AS value, count(*) AS n FROM shoppers WHERE shopper_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
