-- The fact after every delivery batch, compared with the fact after the batch before it.
WITH {staging_ctes}, write AS (
    SELECT DISTINCT s.*, c.id AS c, a.id AS a, t.id AS t FROM sale_feed s
    JOIN stage_customer c ON c.nk_number = s.customer_number AND c.first_batch <= s.batch_no
    JOIN stage_store t ON t.nk_number = s.store_number AND t.first_batch <= s.batch_no
    JOIN stage_article a ON a.nk_number = s.article_number AND a.first_batch <= s.batch_no
    WHERE s.price IS NOT NULL
), state AS (
    SELECT x.batch_no AS from_batch, lead(x.batch_no) OVER (PARTITION BY x.nk ORDER BY x.batch_no) AS until_batch, w.*
    FROM (SELECT DISTINCT nk, batch_no FROM write) x,
    LATERAL (SELECT arg_max(c, seq) AS c, arg_max(a, seq) AS a, arg_max(t, seq) AS t, arg_max(amount, seq) AS amount, arg_max(price, seq) AS price,
                    arg_min(struct_pack(d := sale_date), seq).d AS sold, min(struct_pack(b := batch_no, q := seq)) AS staged
             FROM write y WHERE y.nk = x.nk AND y.batch_no <= x.batch_no) w
), keyed AS (
    SELECT *, concat_ws('.', c, a, t, strftime(timezone('UTC', sold), '%Y%m%d'), strftime(timezone('UTC', sold), '%H%M')) AS nk
    FROM state WHERE sold IS NOT NULL
), event AS (
    SELECT nk, from_batch AS batch_no FROM keyed UNION SELECT nk, until_batch FROM keyed WHERE until_batch IS NOT NULL
), fact AS (
    SELECT e.nk, e.batch_no, arg_max(struct_pack(amount := k.amount, value := k.price), k.staged) AS new
    FROM event e LEFT JOIN keyed k ON k.nk = e.nk AND k.from_batch <= e.batch_no AND (k.until_batch IS NULL OR e.batch_no < k.until_batch)
    GROUP BY ALL
), change AS (SELECT *, lag(new) OVER (PARTITION BY nk ORDER BY batch_no) AS old FROM fact)
SELECT batch_no, nk, CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS change,
       old.amount AS old_amount, old.value AS old_value, new.amount AS new_amount, new.value AS new_value
FROM change WHERE old IS DISTINCT FROM new
