-- Staged sales, as written and read back.
WITH {staging_ctes}
SELECT id, nk, customer_number, store_number, article_number, sale_date, price, amount FROM stage_sale
