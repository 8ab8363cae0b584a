-- Without record_id, which for a new record may be any unused number.
WITH changes AS {{staged_changes}}
SELECT * FROM changes
UNION ALL BY NAME
SELECT * EXCLUDE (record_id)
FROM departure_records ANTI JOIN changes USING (station_id, vehicle_id, scheduled_departure_utc)
