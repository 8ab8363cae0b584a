WITH offers AS (
    SELECT *, station_id IN (
        SELECT requested_station FROM board_polls WHERE trigger_source = 'timer') AS is_hub
    FROM {{parse_station_catalogue}}
)
SELECT * FROM {{merged_stations}}
