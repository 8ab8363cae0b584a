-- Without record_id, which for a new record may be any unused number.
WITH stored_records AS (FROM departure_records), sightings AS (
    SELECT * FROM {{parse_board_departures}}
    WHERE run_id IN (SELECT run_id FROM {{poll_verdicts}} WHERE is_pending AND reason IS NULL)
), changes AS {{folded_sightings}}
SELECT * FROM changes
UNION ALL BY NAME
SELECT * EXCLUDE (record_id)
FROM departure_records ANTI JOIN changes USING (station_id, vehicle_id, scheduled_departure_utc)
