-- Facts of days before 2000 or after 2009; every minute has a row.
WITH {staging_ctes}, {fact_ctes}
SELECT nk, id_dim_date, id_dim_time, 'date' AS missing FROM fact WHERE id_dim_date NOT BETWEEN 20000101 AND 20091231
