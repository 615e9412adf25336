WITH lines AS (
    SELECT 'daily_lines' AS table_name, *, line_count IS NULL AS has_null FROM daily_lines
    UNION ALL BY NAME
    SELECT 'hourly_lines' AS table_name, *, equipment IS NULL OR work_hour IS NULL OR line_count IS NULL AS has_null
    FROM hourly_lines
    UNION ALL BY NAME
    SELECT 'tier_lines' AS table_name, *, tier IS NULL OR line_count IS NULL AS has_null FROM tier_lines
    UNION ALL BY NAME
    SELECT 'item_lines' AS table_name, *, item_id IS NULL OR order_id IS NULL AS has_null FROM item_lines
), counts AS (
    SELECT table_name, count(loaded_at) AS total_rows,
           count(loaded_at) FILTER (has_null OR warehouse_id IS NULL OR work_date IS NULL) AS missing_value,
           count(work_date) FILTER (work_date NOT IN (SELECT work_date FROM work_calendar)) AS off_calendar,
           count(*) FILTER (loaded_at::DATE - work_date > 2) AS late,
           count(loaded_at) - count(DISTINCT lines) FILTER (loaded_at IS NOT NULL) AS repeated_row,
           CASE WHEN table_name <> 'item_lines' THEN count(*) FILTER (line_count < 0) END AS negative_lines,
           CASE WHEN table_name = 'hourly_lines' THEN count(*) FILTER (work_hour NOT BETWEEN 0 AND 23) END AS bad_hour
    FROM (VALUES ('daily_lines'), ('hourly_lines'), ('tier_lines'), ('item_lines')) AS names (table_name)
    LEFT JOIN lines USING (table_name)
    GROUP BY table_name
)
SELECT table_name, rule_name, total_rows, failing_rows
FROM counts
UNPIVOT (failing_rows FOR rule_name IN (missing_value, off_calendar, late, repeated_row, negative_lines, bad_hour))
