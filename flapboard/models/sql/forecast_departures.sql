-- The departures that get a forecast, with the delays that it is compared with.
WITH sightings AS (
    SELECT *, scheduled_departure_utc - seen_utc >= INTERVAL 60 MINUTE AS is_early
    FROM staged_departures
    WHERE delay_seconds BETWEEN -3600 AND 172800 AND scheduled_departure_utc >= '2027-01-11'
)
SELECT station_id, vehicle_id, scheduled_departure_utc,
    arg_max(delay_seconds, run_id) FILTER (is_early) OVER departure AS last_known_delay_s,
    delay_seconds AS final_delay_s
FROM sightings
WINDOW departure AS (PARTITION BY station_id, vehicle_id, scheduled_departure_utc)
QUALIFY row_number() OVER (departure ORDER BY run_id DESC) = 1
    AND NOT is_early AND NOT is_canceled AND last_known_delay_s IS NOT NULL
