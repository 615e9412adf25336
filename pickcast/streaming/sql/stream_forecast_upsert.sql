SELECT warehouse_id, work_date, forecast, write_id, coalesce(write_count, 0) AS write_count FROM merged_forecasts
