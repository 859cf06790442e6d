-- Articles as staged through the middle delivery batch: last write wins, ids rank first writes.
WITH applied AS (
    SELECT DISTINCT * FROM product_feed
    WHERE name IS NOT NULL AND length(rtrim(name, ' ')) <= 255 AND (description IS NULL OR length(rtrim(description, ' ')) <= 255)
      AND batch_no <= (SELECT min(batch_no) FROM product_feed WHERE batch_no >= (SELECT (min(batch_no) + max(batch_no)) // 2 FROM product_feed))
), first_write AS (
    SELECT nk_number, row_number() OVER (ORDER BY min((batch_no, seq))) AS id FROM applied GROUP BY nk_number
)
SELECT id, nk_number, name, description, created_by
FROM applied JOIN first_write USING (nk_number)
QUALIFY row_number() OVER (PARTITION BY nk_number ORDER BY seq DESC) = 1
