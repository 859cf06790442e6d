-- The whole sale feed.
SELECT nk, batch_no, seq, customer_number, store_number, article_number, sale_date, price, amount, created_by, received_at FROM sale_feed
