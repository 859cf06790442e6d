-- Customers first staged in the middle delivery batch, numbered after all earlier ones.
WITH first_write AS (
    SELECT nk_number, min((batch_no, seq)) AS place, min(batch_no) AS batch FROM shopper_feed
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
      AND length(rtrim(first_name, ' ')) <= 255 AND length(rtrim(last_name, ' ')) <= 255
    GROUP BY nk_number
)
SELECT nk_number, id FROM (SELECT nk_number, batch, row_number() OVER (ORDER BY place) AS id FROM first_write)
WHERE batch = (SELECT min(batch_no) FROM shopper_feed WHERE batch_no >= (SELECT (min(batch_no) + max(batch_no)) // 2 FROM shopper_feed))
