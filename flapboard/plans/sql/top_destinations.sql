WITH scoped AS (
    SELECT *, unnest(['morning', 'all day']) AS scope FROM {{derived_departures}}
)
SELECT scope, name AS destination_name, country_code AS destination_country,
    count(*) AS departures, count(DISTINCT d.station_id) AS served_from_hubs,
    count(DISTINCT vehicle_id) AS distinct_services, avg(running_delay) AS avg_delay_s,
    (round(1e4 * sum(within_6) / count(within_6)) / 100)::DECIMAL(5,2) AS pct_on_time_6min,
    count(*) FILTER (is_canceled) AS cancellations
FROM scoped d JOIN stations s ON s.station_id = d.destination_station_id
WHERE scope = 'all day' OR departure_hour_local < 12
GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, name, country_code) <= 15
