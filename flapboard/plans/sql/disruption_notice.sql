WITH accepted AS (
    SELECT * FROM staged_departures
    QUALIFY bool_and(delay_seconds BETWEEN -3600 AND 172800) OVER (PARTITION BY run_id)
), readings AS (
    SELECT *, 'cancellation' AS disruption, is_canceled AS is_shown FROM accepted
    UNION ALL
    SELECT *, 'platform change', NOT platform_is_normal FROM accepted
), announcements AS (
    SELECT station_id, disruption, arg_max(is_shown, run_id) AS still_shown,
        max(date_diff('minute', seen_utc, scheduled_departure_utc)) FILTER (is_shown) AS notice
    FROM readings
    GROUP BY station_id, vehicle_id, scheduled_departure_utc, disruption
    HAVING bool_or(is_shown)
)
SELECT station_id, disruption, count(*) AS announced, avg(notice) AS avg_notice_minutes,
    count(*) FILTER (notice < 10) AS short_notice, count(*) FILTER (NOT still_shown) AS withdrawn
FROM announcements
GROUP BY 1, 2
