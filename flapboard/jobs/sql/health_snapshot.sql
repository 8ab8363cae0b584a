SELECT (SELECT max(started_utc) FROM ingestion_runs) AS now_utc,
    if(bool_or(is_stale), 'degraded', 'ok') AS status,
    count(*) AS stations_checked,
    coalesce(list(station_id ORDER BY station_id) FILTER (is_stale), []) AS stale_stations,
    (SELECT count(*) FROM stations) AS stations_rows,
    (SELECT count(*) FROM platforms) AS platforms_rows,
    (SELECT count(*) FROM vehicles) AS vehicles_rows,
    (SELECT count(*) FROM vehicle_types) AS vehicle_types_rows,
    (SELECT count(*) FROM departure_records) AS departure_records_rows,
    (SELECT count(*) FROM ingestion_runs) AS ingestion_runs_rows
FROM {{ingestion_health}}
