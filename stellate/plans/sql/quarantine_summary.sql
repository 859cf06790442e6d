-- Rejected feed rows per feed, delivery batch and reason.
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
), rejected AS (
    SELECT DISTINCT 'shopper_feed' AS feed, seq, batch_no,
        CASE WHEN first_name IS NULL OR last_name IS NULL THEN 'null'
             WHEN length(rtrim(first_name, ' ')) > 255 OR length(rtrim(last_name, ' ')) > 255 THEN 'too_long' END AS reason
    FROM shopper_feed
    UNION ALL
    SELECT DISTINCT 'product_feed', seq, batch_no,
        CASE WHEN name IS NULL THEN 'null'
             WHEN length(rtrim(name, ' ')) > 255 OR length(rtrim(description, ' ')) > 255 THEN 'too_long' END
    FROM product_feed
    UNION ALL
    SELECT DISTINCT 'outlet_feed', seq, batch_no,
        CASE WHEN name IS NULL THEN 'null' WHEN length(rtrim(name, ' ')) > 255 THEN 'too_long' END
    FROM outlet_feed
    UNION ALL
    SELECT DISTINCT 'sale_feed', s.seq, s.batch_no,
        CASE WHEN s.price IS NULL THEN 'null'
             WHEN c.first_batch IS NULL OR c.first_batch > s.batch_no THEN 'unknown_customer'
             WHEN t.first_batch IS NULL OR t.first_batch > s.batch_no THEN 'unknown_store'
             WHEN a.first_batch IS NULL OR a.first_batch > s.batch_no THEN 'unknown_article' END
    FROM sale_feed s
    LEFT JOIN customer_first c ON c.nk_number = s.customer_number
    LEFT JOIN store_first t ON t.nk_number = s.store_number
    LEFT JOIN article_first a ON a.nk_number = s.article_number
)
SELECT feed, batch_no, reason, CAST(count(*) AS BIGINT) AS rows
FROM rejected WHERE reason IS NOT NULL GROUP BY 1, 2, 3
