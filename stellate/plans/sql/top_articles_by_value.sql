-- The ten articles with the highest total value per year.
WITH {staging_ctes}, {fact_ctes}, per_article AS (
    SELECT CAST(f.id_dim_date // 10000 AS INTEGER) AS year, a.nk_number AS article_nk, a.name,
           CAST(sum(f.value) AS BIGINT) AS total_value
    FROM fact f JOIN stage_article a ON a.id = f.id_dim_article
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_value DESC, article_nk) AS rank
    FROM per_article
)
SELECT year, CAST(rank AS INTEGER) AS rank, article_nk, name, total_value FROM ranked WHERE rank <= 10
