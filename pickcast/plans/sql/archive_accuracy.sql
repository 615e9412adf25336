SELECT *, lag(mape) OVER (PARTITION BY warehouse_id ORDER BY run_date) AS previous_mape
FROM (SELECT warehouse_id, run_date, count(*) AS row_count, sqrt(avg((forecast - line_count) ^ 2)) AS rmse,
             avg(abs(forecast - line_count)) AS mae, avg(abs((forecast - line_count) / nullif(line_count, 0))) AS mape
      FROM report_rows GROUP BY ALL)
