-- Totals of each month's facts among the states that held when the month closed
-- and among the present ones; every state is worked out from the writes delivered so far.
WITH {staging_ctes}, write AS (
    SELECT DISTINCT s.* FROM sale_feed s
    JOIN stage_customer c ON c.nk_number = s.customer_number AND c.first_batch <= s.batch_no
    JOIN stage_store t ON t.nk_number = s.store_number AND t.first_batch <= s.batch_no
    JOIN stage_article a ON a.nk_number = s.article_number AND a.first_batch <= s.batch_no
    WHERE s.price IS NOT NULL
), month AS (
    SELECT DISTINCT date_trunc('month', CAST(timezone('UTC', sale_date) AS DATE)) AS first_day,
           date_diff('day', DATE '2003-07-01', last_day(CAST(timezone('UTC', sale_date) AS DATE))) AS close
    FROM write WHERE sale_date IS NOT NULL
), snapshot AS (
    SELECT 'closed' AS kind, first_day, close FROM month UNION ALL SELECT 'final', first_day, 1000000 FROM month
), state AS (
    SELECT p.kind, p.first_day, w.nk, arg_max(w.customer_number, w.seq) AS c, arg_max(w.article_number, w.seq) AS a,
           arg_max(w.store_number, w.seq) AS s, arg_max(w.price, w.seq) AS value,
           arg_min(struct_pack(d := w.sale_date), w.seq).d AS sold, min(struct_pack(b := w.batch_no, q := w.seq)) AS staged
    FROM snapshot p JOIN write w ON w.batch_no <= p.close
    WHERE w.nk IN (SELECT nk FROM write x WHERE date_trunc('month', CAST(timezone('UTC', x.sale_date) AS DATE)) = p.first_day)
    GROUP BY ALL
), fact AS (
    SELECT kind, first_day, arg_max(value, staged) AS value
    FROM state WHERE date_trunc('month', CAST(timezone('UTC', sold) AS DATE)) = first_day
    GROUP BY kind, first_day, c, a, s, strftime(timezone('UTC', sold), '%Y%m%d%H%M')
)
SELECT strftime(first_day, '%Y/%m') AS yearmonth,
       count(*) FILTER (kind = 'closed') AS closed_facts,
       CAST(coalesce(sum(value) FILTER (kind = 'closed'), 0) AS BIGINT) AS closed_value,
       count(*) FILTER (kind = 'final') AS final_facts,
       CAST(coalesce(sum(value) FILTER (kind = 'final'), 0) AS BIGINT) AS final_value,
       CAST(coalesce(sum(value) FILTER (kind = 'final'), 0) - coalesce(sum(value) FILTER (kind = 'closed'), 0) AS BIGINT) AS restated
FROM fact GROUP BY first_day
