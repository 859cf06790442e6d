-- Staging articles: last applied write per article number (a NULL
-- description in it wins); ids rank keys by their first applied write.
WITH applied AS (
    SELECT DISTINCT * FROM product_feed
    WHERE name IS NOT NULL
      AND length(rtrim(name, ' ')) <= 255
      AND (description IS NULL OR length(rtrim(description, ' ')) <= 255)
), ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY nk_number ORDER BY seq DESC) AS newest,
           row_number() OVER (PARTITION BY nk_number ORDER BY batch_no, seq) AS oldest
    FROM applied
), firsts AS (
    SELECT nk_number, batch_no AS first_batch, seq AS first_seq FROM ordered WHERE oldest = 1
)
SELECT CAST(row_number() OVER (ORDER BY f.first_batch, f.first_seq) AS BIGINT) AS id,
       o.nk_number, o.name, o.description, o.created_by
FROM ordered o JOIN firsts f USING (nk_number)
WHERE o.newest = 1
