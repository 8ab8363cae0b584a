SELECT station_id, station_name, count(*) AS departures,
    count(DISTINCT departure_date_local) AS days_covered,
    (round(1e4 * sum(within_6) / count(within_6)) / 100)::DECIMAL(5,2) AS pct_on_time_6min,
    (round(1e4 * sum(within_2) / count(within_2)) / 100)::DECIMAL(5,2) AS pct_on_time_2min,
    avg(running_delay) AS avg_delay_s,
    quantile_cont(running_delay, 0.5)::DECIMAL(12,1) AS median_delay_s,
    quantile_cont(running_delay, 0.9)::DECIMAL(12,1) AS p90_delay_s,
    max(running_delay) AS worst_delay_s,
    count(*) FILTER (is_canceled) AS cancellations,
    (round(1e4 * cancellations / count(*)) / 100)::DECIMAL(5,2) AS pct_cancelled,
    count(*) FILTER (NOT platform_is_normal) AS platform_changes,
    (round(1e4 * (sum(within_6) - cancellations) / count(within_6)) / 100)::DECIMAL(12,2)
        AS reliability_score,
    rank() OVER (ORDER BY (sum(within_6) - cancellations) / count(within_6) DESC)::INT
        AS reliability_rank
FROM {{station_departures}}
WHERE station_is_hub
GROUP BY 1, 2
HAVING count(running_delay) >= 30
