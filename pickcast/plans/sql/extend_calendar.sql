WITH weekdays AS (
    SELECT day::DATE AS work_date, last_year, strftime(day, '%m-%d') AS today,
           lag(today) OVER (ORDER BY day) AS previous, lead(today) OVER (ORDER BY day) AS following
    FROM (SELECT year(max(work_date)) AS last_year FROM work_calendar),
         generate_series(make_date(last_year, 12, 1), make_date(last_year + 6, 1, 31), INTERVAL 1 DAY) AS days (day)
    WHERE isodow(day) <= 5
)
SELECT work_date,
       row_number() OVER (PARTITION BY date_trunc('month', work_date) ORDER BY work_date)::INT AS workday_of_month,
       greatest(1, (day(work_date) + isodow(date_trunc('month', work_date)) - 2) // 7
                   + (isodow(date_trunc('month', work_date)) < 4)::INT)::INT AS week_of_month,
       (dayofweek(work_date) + 1)::INT AS day_of_week, day(work_date)::INT AS day_of_month,
       month(work_date)::INT AS month_of_year, year(work_date)::INT AS calendar_year,
       (following IN ('01-01', '07-04'))::INT AS before_holiday, (previous IN ('01-01', '07-04'))::INT AS after_holiday,
       (following = '12-25')::INT AS before_christmas, (previous = '12-25')::INT AS after_christmas
FROM weekdays
WHERE today NOT IN ('01-01', '07-04', '12-25') AND year(work_date) BETWEEN last_year + 1 AND last_year + 5
