SELECT departure_hour_local AS hour_local, coalesce(cells.day_type, 'all') AS day_type,
    sum(departures)::BIGINT AS departures, max(days_covered) AS days_observed,
    (round(CASE WHEN cells.day_type IS NULL THEN sum((100 * departures_per_day)::BIGINT) / count(*)
                ELSE 1e2 * sum(departures) / max(days_covered) END) / 100)::DECIMAL(12,2)
        AS departures_per_day,
    avg(avg_delay_seconds) AS avg_delay_seconds,
    (round(sum((100 * pct_on_time_6min)::BIGINT) / count(pct_on_time_6min)) / 100)::DECIMAL(5,2)
        AS pct_on_time_6min,
    sum(cancellations)::BIGINT AS cancellations
FROM {{station_hourly_pressure}} cells
GROUP BY departure_hour_local, ROLLUP (cells.day_type)
