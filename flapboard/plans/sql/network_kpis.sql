SELECT count(*) AS departures, count(DISTINCT station_id) AS stations_covered,
    count(DISTINCT vehicle_id) AS distinct_vehicles,
    count(DISTINCT departure_date_local) AS days_covered,
    (round(1e1 * sum(running_delay) / count(running_delay)) / 10)::DECIMAL(12,1)
        AS avg_delay_seconds,
    (round(1e4 * sum(within_6) / count(within_6)) / 100)::DECIMAL(5,2) AS pct_on_time_6min,
    (round(1e4 * sum(within_2) / count(within_2)) / 100)::DECIMAL(5,2) AS pct_on_time_2min,
    count(*) FILTER (is_canceled) AS cancellations,
    count(*) FILTER (NOT platform_is_normal) AS platform_changes,
    min(scheduled_departure_local) AS earliest_local, max(scheduled_departure_local) AS latest_local
FROM {{reportable_departures}}
