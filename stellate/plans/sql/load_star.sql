-- Row counts of the four tables a full refresh publishes.
WITH {staging_ctes}, {fact_ctes}
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stage_customer
UNION ALL SELECT 'dim_article', CAST(count(*) AS BIGINT) FROM stage_article
UNION ALL SELECT 'dim_store', CAST(count(*) AS BIGINT) FROM stage_store
UNION ALL SELECT 'fact_sale', CAST(count(*) AS BIGINT) FROM fact
