SELECT station_id, station_name, station_is_hub, departure_date_local,
    count(*) AS departures_observed,
    count(*) FILTER (is_canceled) AS cancellations,
    count(*) FILTER (NOT platform_is_normal) AS platform_changes,
    count(running_delay) AS trains_measured,
    avg(running_delay) AS avg_delay_seconds,
    max(running_delay) AS max_delay_seconds,
    coalesce(sum(running_delay), 0)::BIGINT AS total_delay_seconds,
    (round(1e4 * sum(within_2) / count(within_2)) / 100)::DECIMAL(5,2) AS pct_on_time_2min,
    (round(1e4 * sum(within_6) / count(within_6)) / 100)::DECIMAL(5,2) AS pct_on_time_6min,
    (round(1e4 * cancellations / count(*)) / 100)::DECIMAL(5,2) AS pct_cancelled
FROM {{station_departures}}
GROUP BY 1, 2, 3, 4
