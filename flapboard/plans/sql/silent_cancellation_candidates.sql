SELECT schedule_id, station_name, scheduled_departure_local, train_number, route_short_name,
    trip_headsign, planned_platform
FROM {{schedule_vs_observed}}
WHERE hour_was_sampled AND record_id IS NULL
ORDER BY scheduled_departure_local DESC, schedule_id DESC
LIMIT 25
