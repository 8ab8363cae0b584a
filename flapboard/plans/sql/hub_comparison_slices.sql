SELECT station_name, coalesce(d.day_type, 'all') AS day_type,
    coalesce(d.peak_window, 'all') AS peak_window, count(*) AS departures,
    avg(within_2) AS on_time_2min, avg(running_delay) / 60 AS mean_delay_min,
    sum(running_delay) / 60 AS delay_minutes,
    sum(running_delay) / {{network_delay}} AS share_of_delay,
    (sum(within_6) - count(*) FILTER (is_canceled)) / count(within_6) AS reliability_score
FROM {{reportable_departures}} d
GROUP BY station_name, CUBE (d.day_type, d.peak_window)
