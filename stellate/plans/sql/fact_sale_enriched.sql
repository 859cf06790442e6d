-- Every fact with the names of its customer, article and store and the labels of its day and minute.
WITH {staging_ctes}, {fact_ctes}, {calendar_ctes}
SELECT f.nk, c.first_name, c.last_name, a.name AS article_name, a.description, s.name AS store_name,
       d.yearmonth, d.weekdayname, d.period, m.daytimename, f.amount, f.value
FROM fact f JOIN stage_customer c ON c.id = id_dim_customer JOIN stage_article a ON a.id = id_dim_article
JOIN stage_store s ON s.id = id_dim_store JOIN labelled_day d ON d.id = id_dim_date JOIN labelled_minute m ON m.id = id_dim_time
