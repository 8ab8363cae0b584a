SELECT station_id, station_name, delay_bucket, delay_bucket_order, count(*) AS departures,
    (round(1e4 * count(*) / sum(count(*)) OVER (PARTITION BY station_id)) / 100)::DECIMAL(5,2)
        AS pct_of_station
FROM {{station_departures}}
GROUP BY 1, 2, 3, 4
