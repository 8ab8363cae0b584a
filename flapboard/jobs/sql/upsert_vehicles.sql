WITH steps AS (
    SELECT *, 0 AS step, last_seen_utc AS seen_utc FROM vehicles
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY run_id) AS step FROM {{vehicle_offers}}
)
SELECT vehicle_id, arg_max(short_name, step) AS short_name,
    arg_max(vehicle_number, step) AS vehicle_number, arg_max(type_raw, step) AS type_raw,
    arg_max(type_code, step) AS type_code, arg_max(service_line, step) AS service_line,
    arg_max(source_url, step) AS source_url,
    coalesce(min(first_seen_utc), min(seen_utc)) AS first_seen_utc, max(seen_utc) AS last_seen_utc
FROM steps
GROUP BY vehicle_id
