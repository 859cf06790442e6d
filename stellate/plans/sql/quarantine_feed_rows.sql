-- Every distinct rejected feed row with the first failed rule.
WITH customer_first AS (
    SELECT nk_number, min(batch_no) AS first_batch FROM shopper_feed
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
      AND length(rtrim(first_name, ' ')) <= 255 AND length(rtrim(last_name, ' ')) <= 255
    GROUP BY nk_number
), article_first AS (
    SELECT nk_number, min(batch_no) AS first_batch FROM product_feed
    WHERE name IS NOT NULL AND length(rtrim(name, ' ')) <= 255
      AND (description IS NULL OR length(rtrim(description, ' ')) <= 255)
    GROUP BY nk_number
), store_first AS (
    SELECT nk_number, min(batch_no) AS first_batch FROM outlet_feed
    WHERE name IS NOT NULL AND length(rtrim(name, ' ')) <= 255
    GROUP BY nk_number
), customers AS (
    SELECT DISTINCT 'shopper_feed' AS feed, seq, nk_number AS natural_key,
        CASE WHEN first_name IS NULL OR last_name IS NULL THEN 'null'
             WHEN length(rtrim(first_name, ' ')) > 255 OR length(rtrim(last_name, ' ')) > 255 THEN 'too_long' END AS reason,
        CASE WHEN first_name IS NULL THEN 'first_name' WHEN last_name IS NULL THEN 'last_name'
             WHEN length(rtrim(first_name, ' ')) > 255 THEN 'first_name' ELSE 'last_name' END AS "column"
    FROM shopper_feed
), articles AS (
    SELECT DISTINCT 'product_feed' AS feed, seq, nk_number AS natural_key,
        CASE WHEN name IS NULL THEN 'null'
             WHEN length(rtrim(name, ' ')) > 255 OR length(rtrim(description, ' ')) > 255 THEN 'too_long' END AS reason,
        CASE WHEN name IS NULL THEN 'name' WHEN length(rtrim(name, ' ')) > 255 THEN 'name' ELSE 'description' END AS "column"
    FROM product_feed
), stores AS (
    SELECT DISTINCT 'outlet_feed' AS feed, seq, nk_number AS natural_key,
        CASE WHEN name IS NULL THEN 'null' WHEN length(rtrim(name, ' ')) > 255 THEN 'too_long' END AS reason,
        'name' AS "column"
    FROM outlet_feed
), sales AS (
    SELECT DISTINCT 'sale_feed' AS feed, s.seq, s.nk AS natural_key,
        CASE WHEN s.price IS NULL THEN 'null'
             WHEN c.first_batch IS NULL OR c.first_batch > s.batch_no THEN 'unknown_customer'
             WHEN t.first_batch IS NULL OR t.first_batch > s.batch_no THEN 'unknown_store'
             WHEN a.first_batch IS NULL OR a.first_batch > s.batch_no THEN 'unknown_article' END AS reason,
        CASE WHEN s.price IS NULL THEN 'price'
             WHEN c.first_batch IS NULL OR c.first_batch > s.batch_no THEN 'customer_number'
             WHEN t.first_batch IS NULL OR t.first_batch > s.batch_no THEN 'store_number'
             ELSE 'article_number' END AS "column"
    FROM sale_feed s
    LEFT JOIN customer_first c ON c.nk_number = s.customer_number
    LEFT JOIN store_first t ON t.nk_number = s.store_number
    LEFT JOIN article_first a ON a.nk_number = s.article_number
)
SELECT * FROM (
    SELECT * FROM customers UNION ALL SELECT * FROM articles
    UNION ALL SELECT * FROM stores UNION ALL SELECT * FROM sales
) WHERE reason IS NOT NULL
