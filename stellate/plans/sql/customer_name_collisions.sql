-- First and last names held by several staged customers.
WITH {staging_ctes}
SELECT 'first_name' AS name_column, first_name AS name, CAST(count(*) AS BIGINT) AS customers, min(nk_number) AS min_nk
FROM stage_customer GROUP BY first_name HAVING count(*) > 1
UNION ALL
SELECT 'last_name', last_name, CAST(count(*) AS BIGINT), min(nk_number)
FROM stage_customer GROUP BY last_name HAVING count(*) > 1
