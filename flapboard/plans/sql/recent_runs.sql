SELECT run_id, trigger_source, requested_station, station_id, status, api_status_code,
    departures_returned, rows_inserted, rows_updated, rows_skipped, duration_ms, started_utc,
    finished_utc, error_message
FROM ingestion_runs
QUALIFY row_number() OVER (ORDER BY run_id DESC) <= 20
