SELECT 'stations' AS table_name, count(*) AS row_count FROM stations
UNION ALL SELECT 'platforms', count(*) FROM platforms
UNION ALL SELECT 'vehicles', count(*) FROM vehicles
UNION ALL SELECT 'vehicle_types', count(*) FROM vehicle_types
UNION ALL SELECT 'departure_records', count(*) FROM departure_records
UNION ALL SELECT 'ingestion_runs', count(*) FROM ingestion_runs
