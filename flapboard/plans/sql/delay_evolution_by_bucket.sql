SELECT delay_bucket, delay_bucket_order, count(*) AS departures,
    count(*) / sum(count(*)) OVER () AS share_of_departures,
    avg(delay_growth_s) AS delay_growth_s,
    count(*) FILTER (delay_growth_s > 300) AS deteriorated_5min
FROM {{derived_departures}}
GROUP BY 1, 2
