SELECT *, row_number() OVER (PARTITION BY warehouse_id, tier ORDER BY round(rmse, 6), member_no)::INT AS member_rank
FROM (SELECT warehouse_id, tier, member_no, count(*) AS pair_count, sqrt(avg((forecast - line_count) ^ 2)) AS rmse
      FROM finite_members JOIN tier_actuals USING (warehouse_id, tier, work_date) GROUP BY ALL)
