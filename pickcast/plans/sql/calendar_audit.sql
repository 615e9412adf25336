WITH ruled AS (
    SELECT work_date, isodow(date_trunc('month', work_date)) - 1 AS first_weekday,
           MAP {'workday_of_month': row_number() OVER (PARTITION BY date_trunc('month', work_date) ORDER BY work_date),
                'week_of_month': greatest(1, (day(work_date) + first_weekday - 1) // 7 + (first_weekday < 3)::INT),
                'day_of_week': dayofweek(work_date) + 1,
                'day_of_month': day(work_date),
                'month_of_year': month(work_date)} AS expected
    FROM work_calendar
), stored AS (
    SELECT * FROM work_calendar UNPIVOT INCLUDE NULLS (stored_value FOR column_name IN (COLUMNS(* EXCLUDE (work_date))))
)
SELECT work_date, column_name, stored_value, expected[column_name]::INT AS expected_value,
       (SELECT count(*) FROM daily_lines d WHERE d.work_date = stored.work_date) AS affected_rows
FROM stored JOIN ruled USING (work_date)
WHERE stored_value IS NULL OR coalesce(stored_value <> expected_value, stored_value NOT IN (0, 1))
