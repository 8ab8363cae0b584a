SELECT destination_name, count(*) AS departures, avg(running_delay) / 60 AS mean_delay_min,
    avg(within_2) AS on_time_2min, avg(is_canceled::INT) AS cancelled_share
FROM {{reportable_departures}}
GROUP BY destination_name
