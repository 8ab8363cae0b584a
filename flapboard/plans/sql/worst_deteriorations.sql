SELECT record_id, station_name, vehicle_name, destination_name, scheduled_departure_local,
    delay_first_seen_s / 60 AS first_reported_delay_min, delay_minutes AS final_delay_min,
    delay_growth_s / 60 AS growth_min, observation_count,
    date_diff('minute', first_seen_utc, scheduled_departure_utc) AS minutes_of_notice, is_canceled
FROM {{reportable_departures}}
WHERE observation_count > 1 AND delay_growth_s > 300
ORDER BY delay_growth_s DESC, record_id
LIMIT 25
