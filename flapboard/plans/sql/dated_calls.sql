-- Each call on each load date of its service, and what a load does with it.
WITH dated AS (
    SELECT *, regexp_replace(gtfs_station_id, '[^0-9]', '', 'g') AS digits,
        service_date + to_seconds(departure_secs) AS scheduled_departure_local,
        nullif(trim(trip_short_name, {{white_space}}), '') AS train_number
    FROM timetable_calls
    JOIN (SELECT DISTINCT * FROM service_dates WHERE exception_type = 1) USING (service_id)
    JOIN {{timetable_load_dates}} USING (service_date)
), located AS (
    SELECT *,
        (SELECT min(station_id) FROM stations
         WHERE is_hub AND length(digits) >= 6 AND uic_code = lpad(digits, 9, '0')) AS station_id
    FROM dated
)
SELECT *,
    CASE WHEN coalesce(length(digits), 0) < 6 THEN 'no uic'
         WHEN station_id IS NULL THEN 'not a hub'
         WHEN row_number() OVER (PARTITION BY station_id, scheduled_departure_local, train_number
                                 ORDER BY service_date DESC, call_id DESC) > 1 THEN 'duplicate'
         ELSE 'loaded' END AS fate
FROM located
