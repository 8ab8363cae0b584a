WITH days AS (
    SELECT station_id, scheduled_departure_local::DATE AS departure_date_local,
        count(*) AS departures_observed, count(*) FILTER (is_canceled) AS cancellations,
        departures_observed - cancellations AS trains_measured,
        sum(if(is_canceled, 0, delay_seconds))::BIGINT AS total_delay_seconds,
        (round(1e4 * count(*) FILTER (NOT is_canceled AND delay_seconds < 360)
            / nullif(trains_measured, 0)) / 100)::DECIMAL(5,2) AS pct_on_time_6min
    FROM {{merge_staged_departures}}
    GROUP BY 1, 2
)
SELECT *, (station_id, departure_date_local) IN (
    SELECT (station_id, scheduled_departure_local::DATE) FROM {{staged_changes}}) AS refreshed
FROM days
