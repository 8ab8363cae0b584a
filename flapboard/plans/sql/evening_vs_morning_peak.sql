SELECT if(d.station_id IS NULL, 'network', 'station') AS scope,
    coalesce(d.station_id, 'all') AS station_id,
    count(*) FILTER (peak_window = 'morning peak') AS morning_departures,
    count(*) FILTER (peak_window = 'evening peak') AS evening_departures,
    avg(running_delay) FILTER (peak_window = 'morning peak') AS morning_delay_s,
    avg(running_delay) FILTER (peak_window = 'evening peak') AS evening_delay_s,
    evening_departures / nullif(morning_departures, 0) AS volume_ratio,
    evening_delay_s / nullif(morning_delay_s, 0) AS delay_ratio
FROM {{derived_departures}} d
WHERE peak_window IN ('morning peak', 'evening peak')
GROUP BY ROLLUP (d.station_id)
