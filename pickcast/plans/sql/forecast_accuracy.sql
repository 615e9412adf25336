SELECT warehouse_id, period_label, count(*) AS day_count, sqrt(avg(delta * delta)) AS rmse, avg(abs(delta)) AS mae,
       avg(delta) AS mean_error, avg(abs(error_rate)) AS mape
FROM (SELECT *, unnest([strftime(work_date, '%Y-%m'), 'ALL']) AS period_label
      FROM scored_days SEMI JOIN ordinary_days USING (warehouse_id, work_date))
GROUP BY ALL
