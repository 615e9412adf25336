SELECT warehouse_id, tier, count(*) AS day_count,
       count(*) FILTER (line_count < lower_bound) AS below_days,
       count(*) FILTER (line_count > upper_bound) AS above_days,
       count(*) FILTER (line_count BETWEEN lower_bound AND upper_bound) / count(*) AS coverage
FROM bands JOIN tier_actuals USING (warehouse_id, tier, work_date)
WHERE member_count > 1 GROUP BY ALL
