SELECT schedule_id, station_name, scheduled_departure_local, train_number, trip_headsign,
    planned_platform, observed_platform, delay_seconds, is_canceled
FROM {{schedule_vs_observed}}
WHERE planned_platform <> observed_platform
ORDER BY scheduled_departure_local DESC, schedule_id DESC
LIMIT 25
