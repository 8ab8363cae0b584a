WITH failures AS (
    SELECT station_id, started_utc,
        (SELECT min(later.started_utc) FROM ingestion_runs later
         WHERE later.station_id = run.station_id AND later.status = 'success'
             AND later.started_utc >= run.started_utc) AS recovered_utc
    FROM ingestion_runs run
    WHERE status = 'failed' AND station_id IS NOT NULL
)
SELECT station_id, min(started_utc) AS first_failure_utc, max(started_utc) AS last_failure_utc,
    count(*) AS failed_runs, recovered_utc
FROM failures
GROUP BY station_id, recovered_utc
