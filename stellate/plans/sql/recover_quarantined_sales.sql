-- Sale writes applied in the batch that brings the last of their masters.
WITH {staging_ctes}, applied AS (
    SELECT DISTINCT s.*, greatest(s.batch_no, c.first_batch, t.first_batch, a.first_batch) AS applied_batch
    FROM sale_feed s
    JOIN stage_customer c ON c.nk_number = s.customer_number
    JOIN stage_store t ON t.nk_number = s.store_number
    JOIN stage_article a ON a.nk_number = s.article_number
    WHERE s.price IS NOT NULL
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY nk ORDER BY seq DESC) AS newest, row_number() OVER (PARTITION BY nk ORDER BY seq) AS oldest,
           min(applied_batch) OVER (PARTITION BY nk) AS staged_batch,
           bool_and(applied_batch > batch_no) OVER (PARTITION BY nk) AS recovered
    FROM applied
)
SELECT o.nk, o.customer_number, o.store_number, o.article_number, f.sale_date, o.price, o.amount, o.staged_batch, o.recovered
FROM ordered o JOIN ordered f ON f.nk = o.nk AND f.oldest = 1
WHERE o.newest = 1
