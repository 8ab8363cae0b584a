WITH loaded AS (
    SELECT run_id FROM {{poll_verdicts}} WHERE is_pending AND reason IS NULL
), final_stations AS (
    SELECT station_id, arg_max(uic_code, step) AS uic_code, bool_or(is_hub) AS is_hub
    FROM (
        SELECT station_id, uic_code, is_hub, 0 AS step FROM {{seed_station_catalogue}}
        UNION ALL
        SELECT station_id, uic_code, place = 0, 1
        FROM {{station_descriptions}} SEMI JOIN loaded USING (run_id) WHERE found_in = 'board'
    )
    GROUP BY station_id
), final_records AS {{ingest_board_polls}}, trains AS (
    SELECT * FROM {{vehicle_offers}} SEMI JOIN loaded USING (run_id)
), grown(table_name, rows_after) AS (
    SELECT 'stations', count(*) FROM final_stations
    UNION ALL SELECT 'platforms', count(*) FROM (
        SELECT station_id, platform_code FROM platforms
        UNION
        SELECT station_id, platform_code FROM {{board_entries}} SEMI JOIN loaded USING (run_id)
        WHERE is_usable AND platform_code IS NOT NULL)
    UNION ALL SELECT 'vehicles', count(*) FROM (
        SELECT vehicle_id FROM vehicles UNION SELECT vehicle_id FROM trains)
    UNION ALL SELECT 'vehicle_types', count(*) FROM (
        SELECT type_code FROM vehicle_types UNION SELECT type_code FROM trains
        UNION SELECT unnest(['IC', 'S', 'L', 'P', 'EXT', 'EC', 'ECD', 'EUR', 'ICE', 'TGV', 'THA',
                             'T', 'CHAR', 'TRN', 'BUS']))
    UNION ALL SELECT 'departure_records', count(*) FROM final_records
    UNION ALL SELECT 'ingestion_runs', count(*) FROM (
        SELECT run_id FROM ingestion_runs UNION SELECT run_id FROM board_polls
        UNION SELECT run_id FROM catalogue_pulls
        WHERE json_type(if(json_valid(payload), payload, NULL)) = 'OBJECT')
    UNION ALL SELECT 'scheduled_departures', count(*) FROM (
        WITH stations AS (FROM final_stations), departure_records AS (FROM final_records)
        SELECT * FROM {{load_timetable_baseline}})
), given AS (
    SELECT * FROM {{table_counts}}
    UNION ALL SELECT 'scheduled_departures', count(*) FROM scheduled_departures
)
SELECT table_name, row_count AS rows_before, rows_after FROM given JOIN grown USING (table_name)
