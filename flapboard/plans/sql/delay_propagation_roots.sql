WITH RECURSIVE stops AS (
    SELECT *,
        lag(r) OVER (PARTITION BY vehicle_id ORDER BY scheduled_departure_utc, record_id) AS train,
        lag(r) OVER (PARTITION BY station_id, platform_code
                     ORDER BY scheduled_departure_utc, record_id) AS ahead
    FROM departure_records r
    WHERE NOT is_canceled
), late AS (
    SELECT record_id, station_id, delay_seconds,
        CASE WHEN train.delay_seconds >= 120
                  AND scheduled_departure_utc - train.scheduled_departure_utc <= INTERVAL 120 MINUTE
             THEN 'train'
             WHEN platform_code IS NOT NULL AND ahead.delay_seconds >= 120
                  AND scheduled_departure_utc - ahead.scheduled_departure_utc <= INTERVAL 15 MINUTE
             THEN 'platform'
             ELSE 'root' END AS link,
        CASE link WHEN 'train' THEN train.record_id WHEN 'platform' THEN ahead.record_id END
            AS parent_record_id
    FROM stops
    WHERE delay_seconds >= 120
), traced AS (
    SELECT record_id, record_id AS root_record_id, station_id AS root_station_id, 0 AS depth
    FROM late WHERE link = 'root'
    UNION ALL
    SELECT late.record_id, root_record_id, root_station_id, depth + 1
    FROM late JOIN traced ON late.parent_record_id = traced.record_id
)
SELECT record_id, station_id, delay_seconds, parent_record_id, link, root_record_id,
    root_station_id, depth, count(*) OVER (PARTITION BY root_record_id) AS affected_departures
FROM late JOIN traced USING (record_id)
