-- The calendar from the first to the last day of staged sales.
WITH {staging_ctes}, {calendar_ctes}
SELECT CAST(id AS VARCHAR) AS id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, weekdayname,
       strftime(day, '%G/%V') AS yearcalendarweek, period, last_day(day) AS monthend
FROM labelled_day
