SELECT station_name, count(*) AS scheduled, count(record_id) AS observed,
    (round(1e4 * observed / scheduled) / 100)::DECIMAL(5,2) AS coverage_pct,
    scheduled - observed AS unseen_while_watching
FROM {{schedule_vs_observed}}
WHERE hour_was_sampled
GROUP BY station_name
