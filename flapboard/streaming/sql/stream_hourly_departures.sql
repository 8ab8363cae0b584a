WITH latest AS (
    SELECT *, count(*) OVER departure AS readings
    FROM (SELECT DISTINCT * FROM staged_departures)
    WHERE landed_utc - scheduled_departure_utc <= INTERVAL 48 HOUR
        AND delay_seconds BETWEEN -3600 AND 172800
    WINDOW departure AS (PARTITION BY station_id, vehicle_id, scheduled_departure_utc)
    QUALIFY run_id = max(run_id) OVER departure
)
SELECT station_id, date_trunc('hour', scheduled_departure_local) AS hour_start_local,
    count(*) AS departures, sum(readings)::BIGINT AS sightings,
    count(*) FILTER (is_canceled) AS cancellations,
    avg(delay_seconds) FILTER (NOT is_canceled) AS avg_delay_seconds
FROM latest
GROUP BY 1, 2
