SELECT row_id, warehouse_id, tier, DATE '2019-11-01' AS run_date, member_no, work_date, line_count, forecast,
       forecast - line_count AS delta, delta / nullif(line_count, 0) AS error_rate, abs(error_rate) AS error_rate_abs
FROM finite_members JOIN tier_actuals USING (warehouse_id, tier, work_date)
