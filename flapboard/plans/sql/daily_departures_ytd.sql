WITH days AS (SELECT DATE '2026-01-01' + number::INT AS date_key FROM range(730) AS days(number))
SELECT date_key, isodow(date_key) <= 5 AS is_capture_day, count(record_id) > 0 AS was_observed,
    count(record_id) AS departures,
    sum(count(record_id)) OVER (PARTITION BY year(date_key) ORDER BY date_key)::BIGINT
        AS departures_ytd
FROM days LEFT JOIN departure_records ON scheduled_departure_local::DATE = date_key
GROUP BY date_key
