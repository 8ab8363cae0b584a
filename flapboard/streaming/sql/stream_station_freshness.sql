WITH stations AS (
    SELECT station_id, last(run_id ORDER BY started_utc, run_id) AS last_run_id,
        max(started_utc) AS last_run_started_utc,
        last(status ORDER BY started_utc, run_id) AS last_run_status,
        max(started_utc) FILTER (status = 'success') AS last_success_utc,
        count(*) AS runs, count(*) FILTER (status = 'failed') AS failed_runs,
        date_diff('minute', max(started_utc), (SELECT max(started_utc) FROM ingestion_runs))
            AS minutes_since_last_run
    FROM ingestion_runs
    WHERE station_id IS NOT NULL
    GROUP BY station_id
)
SELECT *, minutes_since_last_run > 60 AS is_stale FROM stations
