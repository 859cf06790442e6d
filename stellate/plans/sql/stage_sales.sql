-- Staging sales: writes with a price whose three numbers were staged by the
-- write's batch; last write wins for numbers and measures, the first write
-- keeps sale_date; ids rank keys by their first applied write.
WITH {staging_ctes}
SELECT id, nk, customer_number, store_number, article_number, sale_date, price, amount, created_by
FROM stage_sale
