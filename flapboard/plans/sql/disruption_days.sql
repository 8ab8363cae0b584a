SELECT station_name, departure_date_local, count(*) AS departures,
    count(*) FILTER (is_canceled) AS cancellations,
    count(*) FILTER (NOT platform_is_normal) AS platform_changes,
    count(*) FILTER (is_extra) AS extra_services,
    (round(1e4 * cancellations / count(*)) / 100)::DECIMAL(5,2) AS pct_cancelled
FROM {{station_departures}}
GROUP BY 1, 2
HAVING cancellations + platform_changes > 0
