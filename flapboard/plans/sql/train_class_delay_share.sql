SELECT vehicle_type, coalesce(d.day_type, 'all') AS day_type, count(*) AS departures,
    sum(running_delay) / 60 AS delay_minutes,
    sum(running_delay) / {{network_delay}} AS share_of_delay,
    avg(running_delay) / 60 AS mean_delay_min, avg(within_2) AS on_time_2min
FROM {{reportable_departures}} d
GROUP BY vehicle_type, ROLLUP (d.day_type)
