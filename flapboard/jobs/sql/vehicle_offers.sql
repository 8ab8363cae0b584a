-- Each readable board's last description of each of its trains.
SELECT run_id, started_utc AS seen_utc, vehicle_id,
    left(nullif(trim(entry ->> '$.vehicleinfo.shortname', blanks), ''), 40) AS short_name,
    left(nullif(trim(entry ->> '$.vehicleinfo.number', blanks), ''), 12) AS vehicle_number,
    left(nullif(trim(entry ->> '$.vehicleinfo.type', blanks), ''), 12) AS type_raw,
    if(regexp_full_match(upper(type_raw), 'S\d+'), type_raw[2:9], NULL) AS service_line,
    if(service_line IS NULL, coalesce(left(upper(type_raw), 8), 'TRN'), 'S') AS type_code,
    left(nullif(trim(entry ->> '$.vehicleinfo."@id"', blanks), ''), 200) AS source_url
FROM {{board_entries}}
WHERE is_usable
QUALIFY place = max(place) OVER (PARTITION BY run_id, vehicle_id)
