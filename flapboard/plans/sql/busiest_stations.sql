SELECT station_name, sum(departures_observed)::BIGINT AS departures,
    sum(cancellations)::BIGINT AS cancellations,
    count(DISTINCT departure_date_local) AS days_covered,
    avg(avg_delay_seconds) AS avg_delay_seconds,
    (round(sum((100 * pct_on_time_6min)::BIGINT * trains_measured) / sum(trains_measured)) / 100)
        ::DECIMAL(5,2) AS pct_on_time_6min
FROM {{station_daily_punctuality}}
GROUP BY station_name
ORDER BY departures DESC, station_name
LIMIT 25
