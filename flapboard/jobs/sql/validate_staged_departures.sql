WITH checked AS (
    SELECT run_id, station_id, vehicle_id, scheduled_departure_utc,
        if(delay_seconds BETWEEN -3600 AND 172800, NULL, delay_seconds::VARCHAR) AS delay_range,
        if(station_id IN (SELECT station_id FROM stations), NULL, station_id) AS unknown_station,
        if(destination_station_id IN (SELECT station_id FROM stations), NULL,
           destination_station_id) AS unknown_destination,
        if(vehicle_id IN (SELECT vehicle_id FROM vehicles), NULL, vehicle_id) AS unknown_vehicle,
        if(p.first_seen_utc IS NULL, s.platform_code, NULL) AS unknown_platform
    FROM staged_departures s LEFT JOIN platforms p USING (station_id, platform_code)
)
SELECT DISTINCT *
FROM checked UNPIVOT (bad_value FOR rule IN (
    delay_range, unknown_station, unknown_destination, unknown_vehicle, unknown_platform))
