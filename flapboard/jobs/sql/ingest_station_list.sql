WITH listed AS (
    -- The hubs' names are resolved as if they were the only requests.
    WITH board_polls AS (SELECT name AS requested_station, 0 AS run_id FROM stations WHERE is_hub),
        ingestion_runs AS (FROM board_polls)
    SELECT DISTINCT poll_target FROM {{resolve_hub_requests}} WHERE poll_target IS NOT NULL
), spellings AS (
    SELECT requested_station, poll_target
    FROM {{resolve_hub_requests}} JOIN listed USING (poll_target)
), chosen_polls AS (
    FROM board_polls SEMI JOIN spellings USING (requested_station)
), log AS (
    WITH board_polls AS (FROM chosen_polls)
    FROM {{ingest_run_log}} JOIN spellings USING (requested_station)
), records AS (
    WITH board_polls AS (FROM chosen_polls) FROM {{ingest_board_polls}}
)
SELECT poll_target, count(run_id) AS runs,
    count(*) FILTER (status = 'success') AS runs_succeeded,
    count(*) FILTER (status = 'failed') AS runs_failed,
    coalesce(sum(departures_returned), 0)::BIGINT AS departures_returned,
    coalesce(sum(rows_inserted), 0)::BIGINT AS rows_inserted,
    coalesce(sum(rows_updated), 0)::BIGINT AS rows_updated,
    (SELECT count(*) FROM records WHERE records.station_id = poll_target) AS records_after,
    if(runs_failed = 0, 'ok', 'partial') AS station_status,
    if('failed' IN (SELECT status FROM log), 'partial', 'ok') AS job_status
FROM listed LEFT JOIN log USING (poll_target)
GROUP BY poll_target
