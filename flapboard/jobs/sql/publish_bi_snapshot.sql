SELECT record_id, station_name, station_country, station_latitude::DOUBLE AS station_latitude,
    station_longitude::DOUBLE AS station_longitude, destination_name, destination_country,
    is_international, platform_label, platform_is_normal, vehicle_name, vehicle_type, service_line,
    scheduled_departure_local, date_key, hour_of_day, day_type, peak_window, delay_seconds,
    delay_minutes::DOUBLE AS delay_minutes, delay_bucket, delay_bucket_order, is_on_time_2min,
    is_on_time_6min, is_canceled, has_left, occupancy, observation_count, delay_first_seen_s,
    delay_growth_s
FROM {{calendar_departures}}
