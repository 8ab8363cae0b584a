SELECT if(d.station_name IS NULL, 'network', 'station') AS scope,
    coalesce(d.station_name, 'all') AS station_name,
    count(*) AS departures, count(*) FILTER (is_canceled) AS cancellations,
    count(running_delay) AS trains_measured,
    avg(within_6) AS on_time_6min, avg(within_2) AS on_time_2min,
    avg(running_delay) AS mean_delay_s, avg(running_delay) / 60 AS mean_delay_min,
    sum(running_delay) / 60 AS delay_minutes,
    sum(running_delay) / {{network_delay}} AS share_of_delay,
    avg(is_canceled::INT) AS cancelled_share,
    count(*) FILTER (NOT platform_is_normal) AS platform_changes,
    (sum(within_6) - cancellations) / trains_measured AS reliability_score,
    count(DISTINCT departure_date_local) AS days_observed,
    departures / nullif(days_observed, 0) AS departures_per_day,
    avg(delay_growth_s) AS delay_growth_s,
    count(*) FILTER (delay_growth_s > 300) AS deteriorated_5min
FROM {{reportable_departures}} d
GROUP BY ROLLUP (d.station_name)
