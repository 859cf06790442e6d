-- Feed rows with NULL in required columns.
SELECT DISTINCT 'sale_feed' AS table_name, seq, 'price' AS column_name FROM sale_feed WHERE price IS NULL
UNION SELECT DISTINCT 'sale_feed', seq, 'sale_date' FROM sale_feed WHERE sale_date IS NULL
UNION SELECT DISTINCT 'shopper_feed', seq, 'first_name' FROM shopper_feed WHERE first_name IS NULL
UNION SELECT DISTINCT 'shopper_feed', seq, 'last_name' FROM shopper_feed WHERE last_name IS NULL
UNION SELECT DISTINCT 'product_feed', seq, 'name' FROM product_feed WHERE name IS NULL
