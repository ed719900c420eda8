-- Position of the first forbidden character or keyword in each note.
SELECT product_id, note,
       CAST(CASE WHEN note IS NULL THEN NULL
            WHEN regexp_matches(note, '[`;.*+%$#@!?|]|(?i:alter|create|delete|drop|execute|insert|merge|update|union)') THEN length(regexp_extract(note, '(?s)^(.*?)(?:[`;.*+%$#@!?|]|(?i:alter|create|delete|drop|execute|insert|merge|update|union))', 1)) + 1
            ELSE 0 END AS INTEGER) AS position
FROM discount_rates
