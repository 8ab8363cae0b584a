WITH pages(page, rows_written, covered) AS (
    SELECT 'scorecard', count(*), sum(departures) FILTER (scope = 'network')
    FROM {{measure_scorecard}}
    UNION ALL SELECT 'rush_hour', count(*), sum(departures) FILTER (day_type = 'all')
    FROM {{rush_hour_matrix}}
    UNION ALL SELECT 'train_class', count(*), sum(departures) FILTER (day_type = 'all')
    FROM {{train_class_delay_share}}
    UNION ALL SELECT 'platforms', count(*), sum(departures) FROM {{platform_congestion}}
    UNION ALL SELECT 'hubs', count(*),
        sum(departures) FILTER (day_type = 'all' AND peak_window = 'all')
    FROM {{hub_comparison_slices}}
    UNION ALL SELECT 'delay_evolution', count(*), sum(departures) FROM {{delay_evolution_by_bucket}}
    UNION ALL SELECT 'destinations', count(*), sum(departures) FROM {{destination_performance}}
    UNION ALL SELECT 'quality', 1, count(*) FROM departure_records
)
SELECT page, rows_written, coalesce(covered, 0)::BIGINT AS departures_covered FROM pages
