-- Raw names cut to 50 code points, flagging the longer ones.
SELECT 'shoppers' AS source, shopper_id AS id, substring(shopper_name, 1, 50) AS name, coalesce(length(shopper_name) > 50, false) AS clipped FROM shoppers
UNION ALL
SELECT 'sellers', seller_id, substring(seller_name, 1, 50), coalesce(length(seller_name) > 50, false) FROM sellers
UNION ALL
SELECT 'products', product_id, substring(product_name, 1, 50), coalesce(length(product_name) > 50, false) FROM products
