-- Grain keys produced by several staged sales, with the winning sale.
WITH {staging_ctes}, {fact_ctes}
SELECT fact_nk AS nk, CAST(count(*) AS BIGINT) AS sales, min(sale_nk) AS min_sale_nk,
       max(sale_nk) AS max_sale_nk, arg_max(sale_nk, sale_id) AS winner_sale_nk
FROM sale_grain_keyed GROUP BY fact_nk HAVING count(*) > 1
