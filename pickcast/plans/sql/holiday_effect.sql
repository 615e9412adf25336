WITH days AS (
    SELECT *, dayofweek(work_date) AS weekday FROM unexcluded_days JOIN calendar_days USING (work_date)
    WHERE work_date < DATE '2019-01-18'
), baselines AS (
    SELECT warehouse_id, calendar_year, weekday, avg(line_count) AS baseline
    FROM days SEMI JOIN normal_days USING (work_date) GROUP BY ALL
), flagged AS (
    SELECT * FROM days
    UNPIVOT (flag FOR flag_name IN (before_holiday, after_holiday, before_christmas, after_christmas)) WHERE flag = 1
)
SELECT warehouse_id, flag_name, count(*) AS day_count, sum(line_count)::BIGINT AS line_count,
       sum(baseline) AS baseline_lines, sum(line_count) / nullif(sum(baseline), 0) AS volume_ratio
FROM flagged JOIN baselines USING (warehouse_id, calendar_year, weekday) GROUP BY ALL
