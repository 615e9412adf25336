WITH overall AS (
    SELECT warehouse_id, avg(line_count) AS mean, count(*) AS n FROM daily_history GROUP BY ALL
), weekdays AS (
    SELECT warehouse_id, dayofweek(work_date) AS weekday, avg(line_count) AS mean, count(*) AS n
    FROM daily_history GROUP BY ALL
)
SELECT o.warehouse_id, work_date, coalesce(w.mean, o.mean) AS forecast,
       CASE WHEN w.n IS NULL THEN 'overall' ELSE 'weekday' END AS basis, coalesce(w.n, o.n) AS history_rows
FROM overall o CROSS JOIN coming_week
LEFT JOIN weekdays w ON w.warehouse_id = o.warehouse_id AND w.weekday = dayofweek(work_date)
