-- Per delivery batch: distinct writes, late writes (over two days) and the oldest sale date.
WITH w AS (SELECT DISTINCT seq, batch_no, sale_date, received_at FROM sale_feed)
SELECT batch_no, CAST(count(*) AS BIGINT) AS writes,
       CAST(count(*) FILTER (WHERE sale_date IS NOT NULL
            AND epoch_us(received_at) - epoch_us(sale_date) > 2 * 86400000000) AS BIGINT) AS late_writes,
       min(sale_date) AS oldest_sale_date
FROM w GROUP BY batch_no
