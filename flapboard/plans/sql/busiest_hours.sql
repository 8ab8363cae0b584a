SELECT departure_hour_local AS hour_local, day_type, count(*) AS departures,
    count(DISTINCT departure_date_local) AS days_observed,
    (round(1e2 * departures / days_observed) / 100)::DECIMAL(12,2) AS departures_per_day,
    avg(running_delay) AS avg_delay_s,
    count(*) FILTER (is_canceled) AS cancellations,
    (round(1e4 * sum(within_6) / count(within_6)) / 100)::DECIMAL(5,2) AS pct_on_time_6min,
    rank() OVER (PARTITION BY day_type ORDER BY departures / days_observed DESC)::INT
        AS rank_in_day_type
FROM {{derived_departures}}
GROUP BY 1, 2
