-- Every entry of every readable board, with its key if it has one.
WITH lists AS (
    SELECT run_id, started_utc, station_id,
        CASE json_type(document, '$.departures.departure')
            WHEN 'ARRAY' THEN json_extract(document, '$.departures.departure[*]')
            WHEN 'OBJECT' THEN [json_extract(document, '$.departures.departure')] END AS entries
    FROM {{board_documents}}
    WHERE outcome = 'ok'
), entries AS (
    SELECT run_id, started_utc, station_id, {{white_space}} AS blanks,
        unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM lists
), texts AS (
    SELECT *,
        coalesce(nullif(entry ->> '$.vehicleinfo.name', ''), entry ->> '$.vehicle') AS vehicle,
        coalesce(nullif(entry ->> '$.platforminfo.name', ''), entry ->> '$.platform') AS platform,
        TRY_CAST(regexp_extract(trim(entry ->> '$.time', blanks), '^[+-]?\d+$') AS BIGINT) AS second
    FROM entries
)
SELECT run_id, started_utc, station_id, blanks, entry, place,
    left(nullif(trim(vehicle, blanks), ''), 40) AS vehicle_id,
    CASE WHEN second BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(second * 1000000) END AS scheduled_departure_utc,
    nullif(left(nullif(trim(platform, blanks), ''), 8), '?') AS platform_code,
    vehicle_id IS NOT NULL AND scheduled_departure_utc IS NOT NULL AS is_usable
FROM texts
