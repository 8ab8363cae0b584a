SELECT station_name, platform_label, count(*) AS departures,
    count(*) FILTER (is_international) AS international_departures,
    international_departures / departures AS international_share,
    avg(running_delay) / 60 AS mean_delay_min, sum(running_delay) / 60 AS delay_minutes,
    avg(within_2) AS on_time_2min
FROM {{reportable_departures}}
GROUP BY 1, 2
