-- Without error_message, whose wording is free.
WITH polls AS (
    SELECT *, reason IS NULL AS ok FROM {{poll_verdicts}} WHERE is_pending
), applied AS (
    SELECT run_id, record_id IS NULL AND run_id = min(run_id) OVER (
        PARTITION BY station_id, vehicle_id, scheduled_departure_utc) AS is_insert
    FROM {{parse_board_departures}}
    LEFT JOIN departure_records USING (station_id, vehicle_id, scheduled_departure_utc)
    WHERE run_id IN (SELECT run_id FROM polls WHERE ok)
        AND (record_id IS NULL OR run_id > last_seen_run_id)
), actions AS (
    SELECT run_id, count(*) FILTER (is_insert) AS inserts, count(*) - inserts AS updates
    FROM applied GROUP BY run_id
), named AS (
    SELECT run_id, count(DISTINCT station_id) AS places
    FROM {{station_descriptions}} WHERE found_in = 'board' GROUP BY run_id
), trains AS (
    SELECT run_id, count(DISTINCT vehicle_id) AS trains
    FROM {{board_entries}} WHERE is_usable GROUP BY run_id
)
SELECT run_id, trigger_source, invocation_id, requested_station,
    coalesce(audit.station_id, hub.station_id) AS station_id, started_utc, api_status_code,
    if(ok, feed_timestamp_utc, NULL) AS feed_timestamp_utc,
    if(ok, 'success', 'failed') AS status, departures_returned,
    coalesce(inserts, 0)::INT AS rows_inserted, coalesce(updates, 0)::INT AS rows_updated,
    if(ok, duplicates_dropped + unusable_dropped, NULL) AS rows_skipped,
    if(ok, places, 0)::INT AS stations_upserted,
    if(ok, coalesce(trains.trains, 0), 0)::INT AS vehicles_upserted
FROM polls
JOIN {{audit_board_payloads}} audit USING (run_id)
JOIN {{resolve_hub_requests}} hub USING (requested_station)
LEFT JOIN actions USING (run_id)
LEFT JOIN named USING (run_id)
LEFT JOIN trains USING (run_id)
