SELECT vehicle_name, vehicle_type, station_name, destination_name, count(*) AS observations,
    count(DISTINCT departure_date_local) AS days_seen,
    (round(1e1 * sum(delay_seconds) / count(*)) / 10)::DECIMAL(12,1) AS avg_delay_s,
    max(delay_seconds) AS worst_delay_s, count(*) FILTER (is_canceled) AS times_cancelled,
    (round(1e4 * sum(within_6) / count(within_6)) / 100)::DECIMAL(5,2) AS pct_on_time_6min
FROM {{reportable_departures}}
GROUP BY 1, 2, 3, 4
HAVING days_seen >= 2
ORDER BY avg_delay_s DESC, 1 NULLS FIRST, 2, 3, 4 NULLS FIRST
LIMIT 20
