WITH counts(rule, table_name, rows_checked, violations) AS (
    SELECT 'duplicate_key', 'departure_records', count(*),
        count(*) - count(DISTINCT (station_id, vehicle_id, scheduled_departure_utc))
    FROM departure_records
    UNION ALL SELECT 'delay_range', 'departure_records', count(*),
        count(*) FILTER (delay_seconds NOT BETWEEN -3600 AND 172800)
    FROM departure_records
    UNION ALL SELECT 'observation_count', 'departure_records', count(*),
        count(*) FILTER (observation_count < 1)
    FROM departure_records
    UNION ALL SELECT 'seen_order', 'departure_records', count(*),
        count(*) FILTER (last_seen_utc < first_seen_utc)
    FROM departure_records
    UNION ALL SELECT 'station', 'departure_records', count(*),
        count(*) FILTER (station_id NOT IN (SELECT station_id FROM stations))
    FROM departure_records
    UNION ALL SELECT 'destination', 'departure_records', count(*),
        count(destination_station_id)
            FILTER (destination_station_id NOT IN (SELECT station_id FROM stations))
    FROM departure_records
    UNION ALL SELECT 'vehicle', 'departure_records', count(*),
        count(*) FILTER (vehicle_id NOT IN (SELECT vehicle_id FROM vehicles))
    FROM departure_records
    UNION ALL SELECT 'platform', 'departure_records', count(*),
        count(r.platform_code) - count(p.platform_code)
    FROM departure_records r LEFT JOIN platforms p USING (station_id, platform_code)
    UNION ALL SELECT 'first_run', 'departure_records', count(*),
        count(*) FILTER (first_seen_run_id NOT IN (SELECT run_id FROM ingestion_runs))
    FROM departure_records
    UNION ALL SELECT 'last_run', 'departure_records', count(*),
        count(*) FILTER (last_seen_run_id NOT IN (SELECT run_id FROM ingestion_runs))
    FROM departure_records
    UNION ALL SELECT 'vehicle_type', 'vehicles', count(*),
        count(*) FILTER (type_code NOT IN (SELECT type_code FROM vehicle_types))
    FROM vehicles
    UNION ALL SELECT 'platform_station', 'platforms', count(*),
        count(*) FILTER (station_id NOT IN (SELECT station_id FROM stations))
    FROM platforms
    UNION ALL SELECT 'schedule_station', 'scheduled_departures', count(*),
        count(*) FILTER (station_id NOT IN (SELECT station_id FROM stations))
    FROM scheduled_departures
)
SELECT *, violations = 0 AS passed FROM counts
