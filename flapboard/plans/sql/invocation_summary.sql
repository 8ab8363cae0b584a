SELECT invocation_id, trigger_source, min(started_utc) AS started_utc,
    count(*) AS stations_polled,
    count(*) FILTER (status = 'success') AS stations_succeeded,
    stations_polled - stations_succeeded AS stations_failed,
    sum(coalesce(departures_returned, 0))::BIGINT AS departures_returned,
    sum(coalesce(rows_inserted, 0))::BIGINT AS rows_inserted,
    sum(coalesce(rows_updated, 0))::BIGINT AS rows_updated,
    sum(coalesce(duration_ms, 0))::BIGINT AS duration_ms,
    CASE WHEN stations_failed = 0 THEN 'ok' ELSE 'partial' END AS status
FROM ingestion_runs
WHERE invocation_id IS NOT NULL
GROUP BY invocation_id, trigger_source
