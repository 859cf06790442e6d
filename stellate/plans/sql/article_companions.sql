-- The ten articles most similar to each by the baskets that hold both, from three common baskets on.
WITH {staging_ctes}, {fact_ctes}, item AS (
    SELECT DISTINCT f.id_dim_customer AS c, f.id_dim_store AS s, f.id_dim_date AS d, a.nk_number AS article
    FROM fact f JOIN stage_article a ON a.id = f.id_dim_article JOIN stage_customer k ON k.id = f.id_dim_customer
    WHERE k.nk_number <> 999999999
), total AS (
    SELECT article, count(*) AS n FROM item GROUP BY article
), pair AS (
    SELECT x.article AS article_nk, y.article AS companion_nk, count(*) AS baskets
    FROM item x JOIN item y ON x.c = y.c AND x.s = y.s AND x.d = y.d AND x.article <> y.article
    GROUP BY ALL HAVING count(*) >= 3
), scored AS (
    SELECT p.*, p.baskets / CAST(a.n + b.n - p.baskets AS DOUBLE) AS similarity
    FROM pair p JOIN total a ON a.article = article_nk JOIN total b ON b.article = companion_nk
)
SELECT article_nk, CAST(row_number() OVER (PARTITION BY article_nk ORDER BY similarity DESC, companion_nk) AS INTEGER) AS rank,
       companion_nk, baskets, similarity
FROM scored QUALIFY rank <= 10
