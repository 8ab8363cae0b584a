SELECT count(*) AS scheduled, count(record_id) AS observed,
    count(DISTINCT service_date) AS days_covered,
    (round(1e4 * observed / nullif(scheduled, 0)) / 100)::DECIMAL(5,2) AS coverage_pct,
    count(*) FILTER (hour_was_sampled) AS scheduled_sampled,
    count(record_id) FILTER (hour_was_sampled) AS observed_sampled,
    (round(1e4 * observed_sampled / nullif(scheduled_sampled, 0)) / 100)::DECIMAL(5,2)
        AS coverage_sampled_pct,
    scheduled - scheduled_sampled AS scheduled_unsampled,
    scheduled_sampled - observed_sampled AS silent_candidates
FROM {{schedule_vs_observed}}
