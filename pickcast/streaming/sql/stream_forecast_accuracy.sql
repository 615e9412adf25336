SELECT warehouse_id, count(*) AS day_count, max(work_date) AS last_date, sqrt(avg(delta * delta)) AS rmse,
       avg(abs(delta)) AS mae, avg(abs(error_rate)) AS mape
FROM scored_days GROUP BY ALL
