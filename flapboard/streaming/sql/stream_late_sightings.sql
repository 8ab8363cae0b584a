WITH sightings AS (
    SELECT DISTINCT *, landed_utc - scheduled_departure_utc > INTERVAL 48 HOUR AS is_late
    FROM staged_departures
)
SELECT station_id, vehicle_id, scheduled_departure_utc,
    count(*) FILTER (NOT is_late) AS timely_sightings, count(*) FILTER (is_late) AS late_sightings,
    arg_max(delay_seconds, run_id) FILTER (NOT is_late) AS live_delay_s,
    arg_max(delay_seconds, run_id) AS final_delay_s, max(run_id) AS final_run_id
FROM sightings
GROUP BY 1, 2, 3
