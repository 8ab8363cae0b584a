-- The records that the staged backlog inserts or updates.
WITH stored_records AS (FROM departure_records), sightings AS (
    SELECT DISTINCT * FROM staged_departures
    QUALIFY bool_and(delay_seconds BETWEEN -3600 AND 172800) OVER (PARTITION BY run_id)
)
SELECT * FROM {{folded_sightings}}
