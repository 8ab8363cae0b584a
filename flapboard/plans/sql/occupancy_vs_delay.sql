SELECT coalesce(occupancy, 'not reported') AS occupancy, count(*) AS departures,
    (round(1e4 * count(*) / sum(count(*)) OVER ()) / 100)::DECIMAL(5,2) AS pct_of_all,
    (round(1e1 * sum(delay_seconds) / count(*)) / 10)::DECIMAL(12,1) AS avg_delay_s,
    (round(1e4 * sum(within_6) / count(within_6)) / 100)::DECIMAL(5,2) AS pct_on_time_6min
FROM {{derived_departures}}
GROUP BY 1
