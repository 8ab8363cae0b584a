SELECT station_id, platform_label, departure_hour_local AS hour_local, count(*) AS departures,
    avg(running_delay) AS avg_delay_s
FROM {{derived_departures}}
GROUP BY 1, 2, 3
