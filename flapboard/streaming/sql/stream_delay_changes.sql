SELECT station_id, vehicle_id, scheduled_departure_utc, count(DISTINCT run_id) AS sightings,
    first(delay_seconds ORDER BY run_id) AS first_delay_s,
    last(delay_seconds ORDER BY run_id) AS latest_delay_s,
    max(delay_seconds) AS peak_delay_s,
    latest_delay_s - first_delay_s AS delay_growth_s, delay_growth_s > 300 AS deteriorated,
    last(seen_utc ORDER BY run_id) AS last_seen_utc
FROM staged_departures
WHERE delay_seconds BETWEEN -3600 AND 172800
GROUP BY 1, 2, 3
