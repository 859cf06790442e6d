-- Texts over their declared length once trailing blanks are removed.
SELECT DISTINCT 'shopper_feed' AS table_name, seq AS row_id, 'first_name' AS column_name, CAST(length(first_name) AS INTEGER) AS length
FROM shopper_feed WHERE length(rtrim(first_name, ' ')) > 255
UNION SELECT DISTINCT 'shopper_feed', seq, 'last_name', CAST(length(last_name) AS INTEGER) FROM shopper_feed WHERE length(rtrim(last_name, ' ')) > 255
UNION SELECT DISTINCT 'product_feed', seq, 'name', CAST(length(name) AS INTEGER) FROM product_feed WHERE length(rtrim(name, ' ')) > 255
UNION SELECT DISTINCT 'product_feed', seq, 'description', CAST(length(description) AS INTEGER) FROM product_feed WHERE length(rtrim(description, ' ')) > 255
UNION SELECT DISTINCT 'flow_step', id, 'cmd', CAST(length(cmd) AS INTEGER) FROM flow_step WHERE length(rtrim(cmd, ' ')) > 1025
