-- Product master at list prices.
SELECT product_id, trim(product_name, ' ') AS product_name, CAST(list_price AS DECIMAL(25,6)) AS unit_price, (SELECT CAST(max(extracted_at) AS TIMESTAMP) FROM purchases) AS inserted_at, (SELECT CAST(max(extracted_at) AS TIMESTAMP) FROM purchases) AS updated_at FROM products
