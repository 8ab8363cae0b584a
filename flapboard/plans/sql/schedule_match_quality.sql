SELECT match_quality, count(*) AS departures,
    (round(1e4 * count(*) / sum(count(*)) OVER ()) / 100)::DECIMAL(5,2) AS pct_of_all
FROM {{schedule_vs_observed}}
GROUP BY match_quality
