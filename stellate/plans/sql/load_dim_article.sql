-- Article dimension loaded from staging into an empty table.
WITH {staging_ctes}
SELECT id, nk_number AS nk, name, description,
       TIMESTAMPTZ '2010-12-31 23:59:00+00' AS created_at, 'etl' AS created_by
FROM stage_article
