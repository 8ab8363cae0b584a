WITH chosen AS (
    FROM {{reportable_departures}} WHERE station_name IN (SELECT name FROM stations WHERE is_hub)
), pages AS (
    SELECT 'platforms' AS page, platform_label AS item, * FROM chosen
    WHERE vehicle_type IN (SELECT label FROM vehicle_types WHERE is_documented)
    UNION ALL
    SELECT 'hubs', 'all', * FROM chosen
    WHERE day_type = 'weekday' AND peak_window IN ('morning peak', 'evening peak')
    UNION ALL
    (SELECT 'live', record_id::VARCHAR, * FROM chosen WHERE is_canceled AND delay_seconds >= 360
     ORDER BY scheduled_departure_local DESC, record_id DESC LIMIT 200)
)
SELECT page, station_name, item, count(*) AS departures,
    count(*) FILTER (is_international) / count(*) AS international_share,
    avg(running_delay) / 60 AS mean_delay_min, sum(running_delay) / 60 AS delay_minutes,
    avg(within_2) AS on_time_2min,
    (sum(within_6) - count(*) FILTER (is_canceled)) / count(within_6) AS reliability_score,
    sum(running_delay) / {{network_delay}} AS share_of_delay
FROM pages
GROUP BY page, station_name, item
