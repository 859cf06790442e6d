-- The sale fact loaded from staging and the three dimensions.
WITH {staging_ctes}, {fact_ctes}
SELECT nk, id_dim_customer, id_dim_article, id_dim_store, id_dim_date, id_dim_time, amount, value,
       TIMESTAMPTZ '2010-12-31 23:59:00+00' AS created_at, 'etl' AS created_by
FROM fact
