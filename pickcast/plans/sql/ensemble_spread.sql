SELECT warehouse_id, tier, work_date, count(*) AS member_count, count(DISTINCT member_no) AS distinct_members,
       avg(forecast) AS mean_forecast, stddev_samp(forecast) AS sd_forecast,
       min(forecast) AS min_forecast, max(forecast) AS max_forecast
FROM finite_members GROUP BY ALL
