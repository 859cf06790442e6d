-- Key values written by two or more rows.
SELECT 'outlet_feed' AS table_name, 'nk_number' AS key_columns, CAST(nk_number AS VARCHAR) AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM outlet_feed WHERE nk_number IS NOT NULL GROUP BY nk_number HAVING count(*) > 1
UNION ALL
SELECT 'outlet_feed', 'name', name, CAST(count(*) AS BIGINT)
FROM outlet_feed WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'shopper_feed', 'nk_number', CAST(nk_number AS VARCHAR), CAST(count(*) AS BIGINT)
FROM shopper_feed WHERE nk_number IS NOT NULL GROUP BY nk_number HAVING count(*) > 1
