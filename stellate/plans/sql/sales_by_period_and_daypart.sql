-- Fact totals by season, weekend and part of the day.
WITH {staging_ctes}, {fact_ctes}, {calendar_ctes}
SELECT period, weekend, daytimename, count(*) AS facts, CAST(sum(amount) AS BIGINT) AS total_amount, CAST(sum(value) AS BIGINT) AS total_value
FROM fact JOIN labelled_day d ON d.id = id_dim_date JOIN labelled_minute m ON m.id = id_dim_time
GROUP BY period, weekend, daytimename
