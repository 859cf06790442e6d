-- What the middle delivery batch does to each dimension.  Staging keeps every key, so no row is only kept.
WITH delivered AS (
    SELECT batch_no FROM shopper_feed UNION SELECT batch_no FROM product_feed UNION SELECT batch_no FROM outlet_feed
), batch AS (
    SELECT min(batch_no) AS b FROM delivered WHERE batch_no >= (SELECT (min(batch_no) + max(batch_no)) // 2 FROM delivered)
), applied AS (
    SELECT 'customer' AS dimension, nk_number AS nk, batch_no, seq, {'one': first_name, 'two': last_name} AS texts FROM shopper_feed
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
      AND length(rtrim(first_name, ' ')) <= 255 AND length(rtrim(last_name, ' ')) <= 255
    UNION ALL SELECT 'article', nk_number, batch_no, seq, {'one': name, 'two': description} FROM product_feed
    WHERE name IS NOT NULL AND length(rtrim(name, ' ')) <= 255 AND (description IS NULL OR length(rtrim(description, ' ')) <= 255)
    UNION ALL SELECT 'store', nk_number, batch_no, seq, {'one': name, 'two': NULL} FROM outlet_feed
    WHERE name IS NOT NULL AND length(rtrim(name, ' ')) <= 255
), state AS (
    SELECT dimension, nk, max(seq) FILTER (batch_no < b) AS before, max_by(texts, seq) FILTER (batch_no < b) AS old, max_by(texts, seq) AS new
    FROM applied, batch WHERE batch_no <= b GROUP BY dimension, nk
)
SELECT dimension, nk, CASE WHEN before IS NULL THEN 'inserted' WHEN old IS DISTINCT FROM new THEN 'updated' ELSE 'unchanged' END AS change
FROM state
