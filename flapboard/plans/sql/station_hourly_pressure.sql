SELECT station_id, station_name, departure_hour_local, day_type, count(*) AS departures,
    count(DISTINCT departure_date_local) AS days_covered,
    (round(1e2 * departures / days_covered) / 100)::DECIMAL(12,2) AS departures_per_day,
    avg(running_delay) AS avg_delay_seconds,
    (round(1e4 * sum(within_6) / count(within_6)) / 100)::DECIMAL(5,2) AS pct_on_time_6min,
    count(*) FILTER (is_canceled) AS cancellations
FROM {{station_departures}}
GROUP BY 1, 2, 3, 4
