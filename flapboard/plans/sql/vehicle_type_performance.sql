SELECT type_code, label AS vehicle_type, is_documented AS type_is_documented,
    count(*) AS departures, count(DISTINCT vehicle_id) AS distinct_vehicles,
    avg(running_delay) AS avg_delay_seconds,
    (round(1e4 * sum(within_6) / count(within_6)) / 100)::DECIMAL(5,2) AS pct_on_time_6min,
    (round(1e4 * count(*) FILTER (is_canceled) / count(*)) / 100)::DECIMAL(5,2) AS pct_cancelled
FROM {{derived_departures}} JOIN vehicles USING (vehicle_id) JOIN vehicle_types USING (type_code)
GROUP BY 1, 2, 3
