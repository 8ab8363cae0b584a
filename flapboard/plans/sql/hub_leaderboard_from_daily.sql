WITH days AS (
    SELECT *, (100 * pct_on_time_6min)::BIGINT * trains_measured AS points_6,
        (100 * pct_on_time_2min)::BIGINT * trains_measured AS points_2,
        nullif(trains_measured, 0) AS trains
    FROM {{station_daily_punctuality}}
    WHERE station_is_hub
)
SELECT station_id, station_name, sum(departures_observed)::BIGINT AS departures,
    count(*) AS days_covered,
    (round(1e1 * sum(total_delay_seconds) / sum(trains)) / 10)::DECIMAL(12,1) AS avg_delay_seconds,
    max(max_delay_seconds) AS worst_delay_seconds,
    (round(sum(points_6) / sum(trains)) / 100)::DECIMAL(5,2) AS pct_on_time_6min,
    (round(sum(points_2) / sum(trains)) / 100)::DECIMAL(5,2) AS pct_on_time_2min,
    sum(cancellations)::BIGINT AS cancellations,
    sum(platform_changes)::BIGINT AS platform_changes,
    (round((sum(points_6) - 10000 * sum(cancellations)) / sum(trains)) / 100)::DECIMAL(12,2)
        AS reliability_score
FROM days
GROUP BY 1, 2
