-- Price history that also closes a version when its product is missing from the next copy.
WITH x AS (
  SELECT extracted_at, lead(extracted_at) OVER (ORDER BY extracted_at) AS next_x
  FROM (SELECT DISTINCT extracted_at FROM product_extracts)
),
e AS (
  SELECT p.product_id, p.extracted_at, trim(p.product_name, ' ') AS product_name, p.list_price, x.next_x,
         lag(p.list_price) OVER w AS prev_price, lag(x.next_x) OVER w AS prev_next_x,
         lead(p.extracted_at) OVER w AS next_seen, row_number() OVER w AS rn
  FROM product_extracts p JOIN x USING (extracted_at)
  WINDOW w AS (PARTITION BY p.product_id ORDER BY p.extracted_at)
),
flag AS (
  SELECT *, (rn = 1 OR prev_next_x IS DISTINCT FROM extracted_at OR prev_price IS DISTINCT FROM list_price) AS is_start,
         CASE WHEN next_x IS NOT NULL AND next_seen IS DISTINCT FROM next_x THEN next_x ELSE next_seen END AS ends_at
  FROM e
),
grp AS (SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END) OVER (PARTITION BY product_id ORDER BY extracted_at) AS vid FROM flag),
firsts AS (SELECT product_id, vid, product_name, list_price, extracted_at AS valid_from FROM grp WHERE is_start),
lasts AS (SELECT product_id, vid, ends_at FROM grp QUALIFY row_number() OVER (PARTITION BY product_id, vid ORDER BY extracted_at DESC) = 1)
SELECT f.product_id, f.product_name, f.list_price, f.valid_from, l.ends_at AS valid_to
FROM firsts f JOIN lasts l USING (product_id, vid)
