-- The fact after every customer whose number is divisible by 8 was erased: their rows go to customer 0.
WITH {staging_ctes}, {fact_ctes}, anonymous AS (
    SELECT CASE WHEN c.nk_number % 8 = 0 THEN '0' || substr(f.nk, strpos(f.nk, '.')) ELSE f.nk END AS nk,
           CASE WHEN c.nk_number % 8 = 0 THEN 0 ELSE f.id_dim_customer END AS id_dim_customer,
           id_dim_article, id_dim_store, id_dim_date, id_dim_time, amount, value
    FROM fact f JOIN stage_customer c ON c.id = f.id_dim_customer
)
SELECT nk, id_dim_customer, id_dim_article, id_dim_store, id_dim_date, id_dim_time,
       CAST(sum(amount) AS BIGINT) AS amount, CAST(sum(value) AS BIGINT) AS value
FROM anonymous GROUP BY ALL
