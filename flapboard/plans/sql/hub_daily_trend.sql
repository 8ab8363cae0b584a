SELECT station_id, station_name, departure_date_local, departures_observed, pct_on_time_6min,
    avg_delay_seconds
FROM {{station_daily_punctuality}}
WHERE station_is_hub
