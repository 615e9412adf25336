SELECT warehouse_id, work_date, forecast, write_id,
       1 + (loaded_at >= DATE '2019-01-21')::INT + (loaded_at >= DATE '2019-01-28')::INT AS batch_no
FROM merged_forecasts
