-- Staged sellers.
SELECT seller_id, trim(seller_name, ' ') AS seller_name FROM sellers
