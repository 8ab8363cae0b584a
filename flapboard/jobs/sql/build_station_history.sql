WITH steps AS (
    SELECT station_id, NULL::BIGINT AS run_id, first_seen_utc AS seen_utc,
        name, standard_name, latitude, longitude
    FROM stations
    UNION ALL
    SELECT station_id, run_id, seen_utc, name, standard_name, latitude, longitude
    FROM {{parse_station_catalogue}}
), states AS (
    SELECT station_id, run_id, seen_utc,
        last_value(COLUMNS('name|itude') IGNORE NULLS) OVER station
    FROM steps
    WINDOW station AS (PARTITION BY station_id ORDER BY run_id NULLS FIRST)
), changes AS (
    FROM states
    QUALIFY (name, standard_name, latitude, longitude) IS DISTINCT FROM
        lag((name, standard_name, latitude, longitude))
            OVER (PARTITION BY station_id ORDER BY run_id NULLS FIRST)
), versions AS (
    SELECT * EXCLUDE (seen_utc), (row_number() OVER station)::INT AS version,
        max(seen_utc) OVER station AS valid_from_utc
    FROM changes
    WINDOW station AS (PARTITION BY station_id ORDER BY run_id NULLS FIRST)
)
SELECT *, lead(valid_from_utc) OVER (PARTITION BY station_id ORDER BY version) AS valid_to_utc,
    valid_to_utc IS NULL AS is_current
FROM versions
