WITH runs AS (
    SELECT *, max(started_utc) OVER () AS now_utc,
        started_utc > now_utc - INTERVAL 24 HOUR AS is_recent
    FROM ingestion_runs
)
SELECT station_id, name AS station_name, is_hub, started_utc AS last_run_started_utc,
    status AS last_run_status, departures_returned AS last_run_departures,
    rows_inserted AS last_run_inserted, rows_updated AS last_run_updated,
    duration_ms AS last_run_duration_ms,
    date_diff('minute', started_utc, now_utc) AS minutes_since_last_run,
    minutes_since_last_run > 60 AS is_stale,
    count(*) FILTER (is_recent AND status = 'failed') OVER station AS failures_last_24h,
    count(*) FILTER (is_recent) OVER station AS runs_last_24h
FROM runs LEFT JOIN stations USING (station_id)
WHERE station_id IS NOT NULL
WINDOW station AS (PARTITION BY station_id)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY started_utc DESC, run_id DESC) = 1
