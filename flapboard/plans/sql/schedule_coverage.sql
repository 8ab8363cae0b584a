SELECT station_id, station_name, service_date, scheduled_hour_local, hour_was_sampled,
    count(*) AS scheduled, count(record_id) AS observed, scheduled - observed AS not_observed,
    (round(1e4 * observed / scheduled) / 100)::DECIMAL(5,2) AS coverage_pct,
    count(*) FILTER (is_canceled) AS cancelled_observed,
    if(hour_was_sampled, not_observed, 0) AS silent_cancellation_candidates
FROM {{schedule_vs_observed}}
GROUP BY 1, 2, 3, 4, 5
