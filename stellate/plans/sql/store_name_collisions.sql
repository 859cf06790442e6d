-- Store names held by several staged stores.
WITH {staging_ctes}
SELECT name, CAST(count(*) AS BIGINT) AS stores, list_sort(list(nk_number)) AS store_numbers
FROM stage_store GROUP BY name HAVING count(*) > 1
