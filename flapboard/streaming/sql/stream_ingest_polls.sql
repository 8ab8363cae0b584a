WITH stored_records AS (FROM departure_records WHERE false), sightings AS (
    SELECT * FROM {{parse_board_departures}}
    QUALIFY bool_and(delay_seconds BETWEEN -3600 AND 172800) OVER (PARTITION BY run_id)
)
SELECT * FROM {{folded_sightings}}
