WITH grid AS (
    SELECT unnest(['weekday', 'weekend', 'all']) AS day_type, hour::INT AS hour_of_day,
        CASE WHEN hour < 6 OR hour > 18 THEN 4 WHEN hour < 9 THEN 1 WHEN hour < 16 THEN 2 ELSE 3 END
            AS window_sort
    FROM range(24) AS hours(hour)
)
SELECT g.day_type, hour_of_day, printf('%02d:00', hour_of_day) AS hour_label,
    ['morning peak', 'off-peak day', 'evening peak', 'off-peak night'][window_sort] AS peak_window,
    window_sort, hour_of_day IN (6, 7, 8, 9, 16, 17, 18, 19) AS is_sampled,
    count(record_id) AS departures,
    departures / nullif(count(DISTINCT departure_date_local), 0) AS departures_per_day,
    avg(running_delay) / 60 AS mean_delay_min, avg(within_2) AS on_time_2min
FROM grid g
LEFT JOIN {{reportable_departures}} d
    ON departure_hour_local = hour_of_day AND g.day_type IN (d.day_type, 'all')
GROUP BY g.day_type, hour_of_day, window_sort
