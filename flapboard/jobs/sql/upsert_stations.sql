WITH offers AS (
    SELECT *, place = 0 AS is_hub
    FROM {{station_descriptions}}
    WHERE found_in = 'board'
    QUALIFY place = min(place) OVER (PARTITION BY run_id, station_id)
)
SELECT * FROM {{merged_stations}}
