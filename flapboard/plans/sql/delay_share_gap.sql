WITH busiest AS (
    SELECT station_id FROM departure_records GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 3
), segmented AS (
    SELECT 'destination' AS split_by, running_delay,
        CASE WHEN country_code = 'BE' THEN 'domestic' WHEN country_code IS NULL THEN 'unknown'
             ELSE 'international' END AS segment
    FROM {{derived_departures}} d LEFT JOIN stations s ON s.station_id = d.destination_station_id
    UNION ALL
    SELECT 'station', running_delay, if(station_id IN (FROM busiest), 'group', 'others')
    FROM {{derived_departures}}
), shares AS (
    SELECT split_by, segment, count(*) AS departures,
        coalesce(sum(running_delay), 0) / 60 AS delay_minutes,
        count(*) / (SELECT count(*) FROM departure_records) AS share_of_departures,
        coalesce(sum(running_delay), 0)
            / (SELECT nullif(sum(delay_seconds), 0) FROM departure_records WHERE NOT is_canceled)
            AS share_of_delay
    FROM segmented
    GROUP BY split_by, segment
)
SELECT *, share_of_delay - share_of_departures AS share_gap FROM shares
