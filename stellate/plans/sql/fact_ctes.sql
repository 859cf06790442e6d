-- Fact rows from staging: grain keys in UTC, highest staging sale id wins.
sale_grain AS (
    SELECT s.id AS sale_id, s.nk AS sale_nk,
           c.id AS id_dim_customer, a.id AS id_dim_article, t.id AS id_dim_store,
           strftime(timezone('UTC', s.sale_date), '%Y%m%d') AS d,
           strftime(timezone('UTC', s.sale_date), '%H%M') AS hm,
           s.amount, s.price
    FROM stage_sale s
    JOIN stage_customer c ON c.nk_number = s.customer_number
    JOIN stage_article a ON a.nk_number = s.article_number
    JOIN stage_store t ON t.nk_number = s.store_number
    WHERE s.sale_date IS NOT NULL
), sale_grain_keyed AS (
    SELECT *, CAST(id_dim_customer AS VARCHAR) || '.' || CAST(id_dim_article AS VARCHAR) || '.'
              || CAST(id_dim_store AS VARCHAR) || '.' || d || '.' || hm AS fact_nk
    FROM sale_grain
), fact AS (
    SELECT fact_nk AS nk, id_dim_customer, id_dim_article, id_dim_store,
           CAST(d AS INTEGER) AS id_dim_date, CAST(hm AS INTEGER) AS id_dim_time,
           amount, price AS value
    FROM (SELECT *, row_number() OVER (PARTITION BY fact_nk ORDER BY sale_id DESC) AS r FROM sale_grain_keyed)
    WHERE r = 1
)
