SELECT warehouse_id, work_date, DATE '2019-01-18' AS run_date,
       row_number() OVER (PARTITION BY warehouse_id ORDER BY work_date)::INT AS line_no, forecast
FROM stored_forecasts
