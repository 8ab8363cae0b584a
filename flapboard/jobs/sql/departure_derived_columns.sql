SELECT record_id, actual_departure_utc, departure_date_local, departure_hour_local,
    departure_dow_local, day_type, peak_window, delay_minutes, delay_bucket, delay_bucket_order,
    is_on_time_2min, is_on_time_6min, delay_growth_s
FROM {{derived_departures}}
