-- Every integer between the smallest and largest delivery batch.
SELECT CAST(range AS BIGINT) AS n
FROM range((SELECT min(batch_no) FROM sale_feed), (SELECT max(batch_no) FROM sale_feed) + 1)
