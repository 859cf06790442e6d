-- Sale numbers none of whose writes is applied.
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
), writes AS (
    SELECT s.nk, s.seq,
           coalesce(c.first_batch <= s.batch_no, false) AS has_c,
           coalesce(t.first_batch <= s.batch_no, false) AS has_s,
           coalesce(a.first_batch <= s.batch_no, false) AS has_a,
           s.price IS NOT NULL AS has_price
    FROM sale_feed s
    LEFT JOIN customer_first c ON c.nk_number = s.customer_number
    LEFT JOIN store_first t ON t.nk_number = s.store_number
    LEFT JOIN article_first a ON a.nk_number = s.article_number
)
SELECT nk, CAST(count(DISTINCT seq) AS BIGINT) AS writes, max(seq) AS last_seq,
       bool_or(NOT has_c) AS missing_customer, bool_or(NOT has_s) AS missing_store,
       bool_or(NOT has_a) AS missing_article
FROM writes GROUP BY nk
HAVING NOT bool_or(has_c AND has_s AND has_a AND has_price)
