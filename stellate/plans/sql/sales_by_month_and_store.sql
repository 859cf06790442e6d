-- Fact totals per calendar month and store number.
WITH {staging_ctes}, {fact_ctes}
SELECT substr(CAST(f.id_dim_date AS VARCHAR), 1, 4) || '/' || substr(CAST(f.id_dim_date AS VARCHAR), 5, 2) AS yearmonth,
       t.nk_number AS store_nk, CAST(count(*) AS BIGINT) AS facts,
       CAST(sum(f.amount) AS BIGINT) AS total_amount, CAST(sum(f.value) AS BIGINT) AS total_value
FROM fact f JOIN stage_store t ON t.id = f.id_dim_store
GROUP BY 1, 2
