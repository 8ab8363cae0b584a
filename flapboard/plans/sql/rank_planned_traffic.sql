WITH kept AS (
    SELECT *, service_date::TIMESTAMP + to_seconds(departure_secs) AS leaves
    FROM timetable_calls JOIN (SELECT DISTINCT * FROM service_dates) USING (service_id)
    WHERE exception_type = 1 AND gtfs_station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY gtfs_station_id, leaves, nullif(trim(trip_short_name, {{white_space}}), '')
        ORDER BY service_date DESC, call_id DESC) = 1
), items(ranking, scope, item, call_id) AS (
    SELECT 'hour', 'network', strftime(leaves, '%H'), call_id FROM kept
    UNION ALL
    SELECT 'platform', gtfs_station_id, coalesce(nullif(platform_code, ''), 'unknown'), call_id
    FROM kept
    UNION ALL
    SELECT 'morning destination', 'network', trip_headsign, call_id FROM kept
    WHERE hour(leaves) < 12 AND trip_headsign IS NOT NULL
)
SELECT ranking, scope, item, count(*) AS departures, count(DISTINCT call_id) AS calls,
    rank() OVER (PARTITION BY ranking, scope ORDER BY departures DESC)::INT AS departures_rank,
    rank() OVER (PARTITION BY ranking, scope ORDER BY calls DESC)::INT AS calls_rank
FROM items
GROUP BY ranking, scope, item
