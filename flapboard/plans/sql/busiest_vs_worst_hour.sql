WITH hours AS (
    SELECT hour_local, departures, departures_per_day, avg_delay_s
    FROM {{busiest_hours}}
    WHERE day_type = 'weekday'
)
(SELECT 'busiest hour' AS metric, * FROM hours ORDER BY departures_per_day DESC, hour_local LIMIT 1)
UNION ALL
(SELECT 'worst-delay hour', * FROM hours WHERE departures >= 10
 ORDER BY avg_delay_s DESC NULLS LAST, hour_local LIMIT 1)
