WITH stops AS (
    SELECT *, lag(station_id) OVER train AS from_station_id,
        lag(delay_seconds) OVER train AS from_delay,
        lag(scheduled_departure_utc) OVER train AS from_time
    FROM departure_records
    WHERE NOT is_canceled
    WINDOW train AS (PARTITION BY vehicle_id ORDER BY scheduled_departure_utc, record_id)
)
SELECT from_station_id, station_id AS to_station_id, count(*) AS legs,
    avg(from_delay) AS avg_delay_from_s,
    avg(delay_seconds::BIGINT - from_delay) AS avg_delay_added_s,
    count(*) FILTER (from_delay >= 120) AS late_at_from,
    count(*) FILTER (from_delay >= 120 AND delay_seconds >= 120) AS still_late,
    count(*) FILTER (from_delay < 120 AND delay_seconds >= 120) AS newly_late,
    still_late / nullif(late_at_from, 0) AS carryover_rate
FROM stops
WHERE from_station_id <> station_id AND scheduled_departure_utc <= from_time + INTERVAL 120 MINUTE
GROUP BY 1, 2
