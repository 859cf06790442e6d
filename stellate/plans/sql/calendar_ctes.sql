-- Labels of the days that staged sales cover, and of all minutes of a day.
sale_day AS (
    SELECT CAST(unnest(generate_series(
               min(CAST(timezone('UTC', sale_date) AS DATE)), max(CAST(timezone('UTC', sale_date) AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM stage_sale
), labelled_day AS (
    SELECT day, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS id, strftime(day, '%Y/%m') AS yearmonth, dayname(day) AS weekdayname,
           CASE WHEN isodow(day) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS weekend,
           CASE WHEN strftime(day, '%m%d') BETWEEN '0701' AND '0831' THEN 'Summer break'
                WHEN strftime(day, '%m%d') BETWEEN '1115' AND '1225' THEN 'Christmas season'
                WHEN strftime(day, '%m%d') > '1225' OR strftime(day, '%m%d') <= '0106' THEN 'Winter break'
                ELSE 'Normal' END AS period
    FROM sale_day
), labelled_minute AS (
    SELECT m // 60 * 100 + m % 60 AS id,
           CASE WHEN m < 360 OR m >= 1350 THEN 'Night' WHEN m < 510 THEN 'Morning' WHEN m < 720 THEN 'AM'
                WHEN m < 1080 THEN 'PM' ELSE 'Evening' END AS daytimename
    FROM range(1440) minutes(m)
)
