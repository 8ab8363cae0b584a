-- Without schedule_id, which for a new row may be any unused number.
SELECT * EXCLUDE (schedule_id, loaded_utc)
FROM scheduled_departures ANTI JOIN {{timetable_load_dates}} USING (service_date)
UNION ALL BY NAME
SELECT station_id, gtfs_station_id, service_date, scheduled_departure_local, train_number,
    route_short_name, trip_headsign, nullif(platform_code, '') AS planned_platform,
    trip_id AS gtfs_trip_id, 'winter-2026' AS feed_version
FROM {{dated_calls}}
WHERE fate = 'loaded'
