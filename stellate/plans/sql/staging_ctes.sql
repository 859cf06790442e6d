-- Staging tables as common table expressions: applied writes, last write
-- wins, ids rank keys by their first applied write (batch_no, seq).
customer_ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY nk_number ORDER BY seq DESC) AS newest,
           row_number() OVER (PARTITION BY nk_number ORDER BY batch_no, seq) AS oldest
    FROM (SELECT DISTINCT * FROM shopper_feed
          WHERE first_name IS NOT NULL AND last_name IS NOT NULL
            AND length(rtrim(first_name, ' ')) <= 255 AND length(rtrim(last_name, ' ')) <= 255)
), stage_customer AS (
    SELECT CAST(row_number() OVER (ORDER BY f.batch_no, f.seq) AS BIGINT) AS id,
           o.nk_number, o.first_name, o.last_name, o.created_by, f.batch_no AS first_batch
    FROM customer_ordered o JOIN customer_ordered f ON f.nk_number = o.nk_number AND f.oldest = 1
    WHERE o.newest = 1
), article_ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY nk_number ORDER BY seq DESC) AS newest,
           row_number() OVER (PARTITION BY nk_number ORDER BY batch_no, seq) AS oldest
    FROM (SELECT DISTINCT * FROM product_feed
          WHERE name IS NOT NULL AND length(rtrim(name, ' ')) <= 255
            AND (description IS NULL OR length(rtrim(description, ' ')) <= 255))
), stage_article AS (
    SELECT CAST(row_number() OVER (ORDER BY f.batch_no, f.seq) AS BIGINT) AS id,
           o.nk_number, o.name, o.description, o.created_by, f.batch_no AS first_batch
    FROM article_ordered o JOIN article_ordered f ON f.nk_number = o.nk_number AND f.oldest = 1
    WHERE o.newest = 1
), store_ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY nk_number ORDER BY seq DESC) AS newest,
           row_number() OVER (PARTITION BY nk_number ORDER BY batch_no, seq) AS oldest
    FROM (SELECT DISTINCT * FROM outlet_feed
          WHERE name IS NOT NULL AND length(rtrim(name, ' ')) <= 255)
), stage_store AS (
    SELECT CAST(row_number() OVER (ORDER BY f.batch_no, f.seq) AS BIGINT) AS id,
           o.nk_number, o.name, o.created_by, f.batch_no AS first_batch
    FROM store_ordered o JOIN store_ordered f ON f.nk_number = o.nk_number AND f.oldest = 1
    WHERE o.newest = 1
), sale_ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY nk ORDER BY seq DESC) AS newest,
           row_number() OVER (PARTITION BY nk ORDER BY batch_no, seq) AS oldest
    FROM (SELECT DISTINCT s.* FROM sale_feed s
          JOIN stage_customer c ON c.nk_number = s.customer_number AND c.first_batch <= s.batch_no
          JOIN stage_store t ON t.nk_number = s.store_number AND t.first_batch <= s.batch_no
          JOIN stage_article a ON a.nk_number = s.article_number AND a.first_batch <= s.batch_no
          WHERE s.price IS NOT NULL)
), stage_sale AS (
    SELECT CAST(row_number() OVER (ORDER BY f.batch_no, f.seq) AS BIGINT) AS id,
           o.nk, o.customer_number, o.store_number, o.article_number, f.sale_date,
           o.price, o.amount, o.created_by
    FROM sale_ordered o JOIN sale_ordered f ON f.nk = o.nk AND f.oldest = 1
    WHERE o.newest = 1
)
