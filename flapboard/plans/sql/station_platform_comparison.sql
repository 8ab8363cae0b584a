SELECT station_id, station_name, count(*) AS platforms_in_use,
    sum(departures)::BIGINT AS departures,
    (round(1e2 * sum(departures) / count(*)) / 100)::DECIMAL(12,2) AS departures_per_platform,
    max(peak_hour_departures) AS busiest_platform_hour,
    avg(avg_delay_seconds) AS avg_delay_seconds,
    sum(platform_changes)::BIGINT AS platform_changes
FROM {{platform_pressure}}
WHERE platform_label <> 'unknown'
GROUP BY 1, 2
