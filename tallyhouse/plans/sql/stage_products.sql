-- Staged products.
SELECT product_id, trim(product_name, ' ') AS product_name, list_price FROM products
