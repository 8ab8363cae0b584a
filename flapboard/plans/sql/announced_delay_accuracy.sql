WITH readings AS (
    SELECT *, arg_max(delay_seconds, run_id) OVER departure AS final_delay
    FROM (SELECT DISTINCT * FROM staged_departures WHERE delay_seconds BETWEEN -3600 AND 172800)
    WINDOW departure AS (PARTITION BY station_id, vehicle_id, scheduled_departure_utc)
    QUALIFY arg_max(has_left AND NOT is_canceled, run_id) OVER departure
        AND run_id < max(run_id) OVER departure AND NOT is_canceled
)
SELECT station_id, 15 * floor(epoch(scheduled_departure_utc - seen_utc) / 900)::BIGINT AS lead_min,
    count(*) AS readings, count(DISTINCT (vehicle_id, scheduled_departure_utc)) AS departures,
    avg(delay_seconds - final_delay) AS bias_s,
    avg(abs(delay_seconds - final_delay)) AS mean_abs_error_s,
    avg((delay_seconds < 360)::INT) AS announced_on_time,
    avg((final_delay < 360)::INT) AS final_on_time
FROM readings
GROUP BY 1, 2
