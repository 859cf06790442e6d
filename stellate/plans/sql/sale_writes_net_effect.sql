-- Net effect of every distinct write per sale number, without validation.
WITH w AS (
    SELECT *, row_number() OVER (PARTITION BY nk ORDER BY seq DESC) AS newest,
              row_number() OVER (PARTITION BY nk ORDER BY seq) AS oldest,
              count(*) OVER (PARTITION BY nk) AS writes
    FROM (SELECT DISTINCT * FROM sale_feed)
)
SELECT n.nk, n.customer_number, n.store_number, n.article_number, o.sale_date, n.price, n.amount,
       n.created_by, CAST(n.writes AS BIGINT) AS writes
FROM w n JOIN w o ON o.nk = n.nk AND o.oldest = 1
WHERE n.newest = 1
