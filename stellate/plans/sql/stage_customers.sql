-- Staging customers: last applied write per customer number; ids rank keys
-- by the (batch_no, seq) of their first applied write.
WITH applied AS (
    SELECT DISTINCT * FROM shopper_feed
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
      AND length(rtrim(first_name, ' ')) <= 255 AND length(rtrim(last_name, ' ')) <= 255
), ordered AS (
    SELECT *,
           row_number() OVER (PARTITION BY nk_number ORDER BY seq DESC) AS newest,
           row_number() OVER (PARTITION BY nk_number ORDER BY batch_no, seq) AS oldest
    FROM applied
), firsts AS (
    SELECT nk_number, batch_no AS first_batch, seq AS first_seq FROM ordered WHERE oldest = 1
)
SELECT CAST(row_number() OVER (ORDER BY f.first_batch, f.first_seq) AS BIGINT) AS id,
       o.nk_number, o.first_name, o.last_name, o.created_by
FROM ordered o JOIN firsts f USING (nk_number)
WHERE o.newest = 1
