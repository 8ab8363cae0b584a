SELECT
    CASE WHEN observation_count = 1 THEN 'seen once (no revision possible)'
         WHEN abs(delay_growth_s) <= 60 THEN 'held steady'
         WHEN delay_growth_s < 0 THEN 'recovered'
         ELSE if(delay_growth_s > 300, 'deteriorated by 5+ min', 'deteriorated by 1-5 min')
    END AS trajectory,
    count(*) AS departures,
    (round(1e4 * count(*) / sum(count(*)) OVER ()) / 100)::DECIMAL(5,2) AS pct_of_all,
    (round(1e1 * sum(delay_first_seen_s) / count(*)) / 10)::DECIMAL(12,1) AS avg_first_delay_s,
    (round(1e1 * sum(delay_seconds) / count(*)) / 10)::DECIMAL(12,1) AS avg_final_delay_s,
    (round(1e2 * sum(observation_count) / count(*)) / 100)::DECIMAL(12,2) AS avg_observations
FROM {{derived_departures}}
GROUP BY trajectory
