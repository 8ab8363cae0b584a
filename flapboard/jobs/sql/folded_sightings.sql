-- The records that a relation named sightings inserts or updates in one named stored_records.
WITH fresh AS (
    SELECT s.*
    FROM sightings s
    LEFT JOIN stored_records r USING (station_id, vehicle_id, scheduled_departure_utc)
    WHERE r.record_id IS NULL OR s.run_id > r.last_seen_run_id
), steps AS (
    SELECT *, 0 AS step FROM stored_records
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY run_id) AS step, 1 AS observation_count,
        seen_utc AS first_seen_utc, seen_utc AS last_seen_utc, delay_seconds AS delay_first_seen_s,
        run_id AS first_seen_run_id, run_id AS last_seen_run_id
    FROM fresh
)
SELECT station_id, vehicle_id, scheduled_departure_utc,
    arg_min(scheduled_departure_local, step) AS scheduled_departure_local,
    arg_max(destination_station_id, step) AS destination_station_id,
    arg_max(platform_code, step) AS platform_code,
    arg_max(platform_is_normal, step) AS platform_is_normal,
    arg_max(delay_seconds, step)::INT AS delay_seconds,
    arg_max(is_canceled, step) AS is_canceled,
    bool_or(has_left) AS has_left,
    arg_max(is_extra, step) AS is_extra,
    coalesce(arg_max(nullif(occupancy, 'unknown'), step), arg_min_null(occupancy, step))
        AS occupancy,
    arg_max(departure_connection, step) AS departure_connection,
    arg_min(first_seen_utc, step) AS first_seen_utc,
    arg_max(last_seen_utc, step) AS last_seen_utc,
    sum(observation_count)::INT AS observation_count,
    arg_min(delay_first_seen_s, step)::INT AS delay_first_seen_s,
    arg_min(first_seen_run_id, step) AS first_seen_run_id,
    arg_max(last_seen_run_id, step) AS last_seen_run_id
FROM steps
GROUP BY 1, 2, 3
HAVING max(step) > 0
