SELECT station_id, platform_code, count(*) AS departures,
    rank() OVER (PARTITION BY station_id ORDER BY count(*) DESC)::INT AS load_rank,
    sum(running_delay) / count(running_delay) AS avg_delay_seconds,
    rank() OVER (PARTITION BY station_id ORDER BY avg_delay_seconds DESC NULLS LAST)::INT
        AS delay_rank,
    load_rank - delay_rank AS rank_divergence
FROM {{derived_departures}}
WHERE platform_code <> 'unknown'
GROUP BY 1, 2
HAVING count(*) >= 5
