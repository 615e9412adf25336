WITH days AS (
    SELECT warehouse_id, work_date, line_count FROM daily_lines SEMI JOIN normal_days USING (work_date)
    WHERE work_date < DATE '2019-01-18' AND line_count IS NOT NULL
), hinges AS (
    SELECT warehouse_id, list_median(counts[1 : (n + 1) // 2]) AS low, list_median(counts[n // 2 + 1 : n]) AS high
    FROM (SELECT warehouse_id, count(*) AS n, list(line_count ORDER BY line_count) AS counts FROM days GROUP BY ALL)
)
SELECT d.*, low - 1.5 * (high - low) AS lower_fence, high + 1.5 * (high - low) AS upper_fence,
       EXISTS (FROM excluded_series_days x WHERE x.warehouse_id = d.warehouse_id AND x.excluded_date = d.work_date)
           AS already_excluded
FROM days d JOIN hinges USING (warehouse_id)
WHERE line_count NOT BETWEEN lower_fence AND upper_fence
