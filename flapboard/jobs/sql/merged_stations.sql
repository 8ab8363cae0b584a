-- The station dimension after a relation named offers.
WITH steps AS (
    SELECT *, 0 AS step, last_seen_utc AS seen_utc FROM stations
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY run_id) AS step FROM offers
)
SELECT station_id, arg_max(uic_code, step) AS uic_code, arg_max(country_code, step) AS country_code,
    arg_max(name, step) AS name, arg_max(standard_name, step) AS standard_name,
    arg_max(latitude, step) AS latitude, arg_max(longitude, step) AS longitude,
    arg_max(source_url, step) AS source_url, bool_or(is_hub) AS is_hub,
    coalesce(min(first_seen_utc), min(seen_utc)) AS first_seen_utc, max(seen_utc) AS last_seen_utc
FROM steps
GROUP BY station_id
