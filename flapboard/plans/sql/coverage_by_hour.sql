WITH hours AS (
    SELECT scheduled_hour_local AS hour_local, count(*) AS scheduled, count(record_id) AS observed,
        bool_or(hour_was_sampled) AS hour_was_sampled
    FROM {{schedule_vs_observed}}
    GROUP BY 1
)
SELECT hour_local, unnest(['scheduled', 'observed']) AS series,
    unnest([scheduled, observed]) AS departures, hour_was_sampled,
    (round(1e4 * observed / scheduled) / 100)::DECIMAL(5,2) AS coverage_pct
FROM hours
