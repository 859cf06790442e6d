-- Fact load matching by staging ids; equal to the natural-key load when the
-- dimensions were loaded from the same staging into empty tables.
WITH {staging_ctes}, {fact_ctes}
SELECT nk, id_dim_customer, id_dim_article, id_dim_store, id_dim_date, id_dim_time, amount, value
FROM fact
