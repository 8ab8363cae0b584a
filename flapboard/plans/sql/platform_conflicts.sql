WITH gaps AS (
    SELECT station_id, platform_label,
        date_diff('minute', lag(actual_departure_utc) OVER platform, actual_departure_utc) AS gap,
        date_diff('minute', lag(scheduled_departure_utc) OVER platform, scheduled_departure_utc)
            AS planned_gap
    FROM {{derived_departures}}
    WHERE NOT is_canceled AND platform_code <> 'unknown'
    WINDOW platform AS (
        PARTITION BY station_id, platform_code
        ORDER BY date_trunc('minute', actual_departure_utc), record_id)
)
SELECT station_id, platform_label, count(*) AS trains_measured,
    count(*) FILTER (gap < 3) AS conflicts,
    count(*) FILTER (gap < 3 AND abs(planned_gap) >= 3) AS from_delay,
    (round(1e4 * conflicts / count(*)) / 100)::DECIMAL(5,2) AS pct_in_conflict
FROM gaps
GROUP BY 1, 2
