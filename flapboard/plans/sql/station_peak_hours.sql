SELECT station_id, station_name, departure_hour_local AS hour_local, departures,
    departures_per_day, avg_delay_seconds, pct_on_time_6min
FROM {{station_hourly_pressure}}
WHERE day_type = 'weekday'
QUALIFY departures_per_day = max(departures_per_day) OVER (PARTITION BY station_id)
