SELECT station_id, station_name, platform_label, count(*) AS departures,
    count(DISTINCT departure_date_local) AS days_covered,
    (round(1e2 * departures / days_covered) / 100)::DECIMAL(12,2) AS departures_per_day,
    count(DISTINCT vehicle_id) AS distinct_vehicles,
    count(*) FILTER (is_canceled) AS cancellations,
    count(*) FILTER (NOT platform_is_normal) AS platform_changes,
    list_max(map_values(histogram(date_trunc('hour', scheduled_departure_local))))::BIGINT
        AS peak_hour_departures,
    avg(running_delay) AS avg_delay_seconds,
    (round(1e4 * sum(within_6) / count(within_6)) / 100)::DECIMAL(5,2) AS pct_on_time_6min,
    (round(1e4 * count(*) / sum(count(*)) OVER (PARTITION BY station_id)) / 100)::DECIMAL(5,2)
        AS pct_of_station,
    rank() OVER (PARTITION BY station_id ORDER BY count(*) DESC)::INT AS load_rank
FROM {{station_departures}}
GROUP BY 1, 2, 3
