SELECT p.schedule_id, p.station_id, s.name AS station_name, p.service_date,
    p.scheduled_departure_local, hour(p.scheduled_departure_local)::INT AS scheduled_hour_local,
    p.train_number, p.route_short_name, p.trip_headsign, p.planned_platform,
    r.record_id, r.delay_seconds, r.is_canceled, r.platform_code AS observed_platform,
    r.observation_count, r.record_id IS NOT NULL AS was_observed,
    (p.station_id, p.service_date + to_hours(hour(p.scheduled_departure_local))) IN (
        SELECT (station_id, date_trunc('hour', scheduled_departure_local)) FROM departure_records
    ) AS hour_was_sampled,
    CASE WHEN v.vehicle_number = p.train_number THEN 'time + train number'
         WHEN was_observed THEN 'time only' ELSE 'not observed' END AS match_quality,
    p.planned_platform <> r.platform_code AS departed_from_different_platform
FROM scheduled_departures p
JOIN stations s USING (station_id)
LEFT JOIN departure_records r USING (station_id, scheduled_departure_local)
LEFT JOIN vehicles v USING (vehicle_id)
QUALIFY row_number() OVER (
    PARTITION BY p.schedule_id ORDER BY match_quality = 'time only', r.record_id) = 1
