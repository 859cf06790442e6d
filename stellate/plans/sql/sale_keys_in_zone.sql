-- Date and time keys of staged sales in UTC and in Berlin time.
WITH {staging_ctes}
SELECT nk,
       CAST(strftime(timezone('UTC', sale_date), '%Y%m%d') AS INTEGER) AS utc_date_key,
       CAST(strftime(timezone('UTC', sale_date), '%H%M') AS INTEGER) AS utc_time_key,
       CAST(strftime(timezone('Europe/Berlin', sale_date), '%Y%m%d') AS INTEGER) AS local_date_key,
       CAST(strftime(timezone('Europe/Berlin', sale_date), '%H%M') AS INTEGER) AS local_time_key
FROM stage_sale WHERE sale_date IS NOT NULL
