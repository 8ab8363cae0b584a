-- All departure records with their derived columns. The last three ease the other statements.
SELECT *,
    scheduled_departure_utc + to_seconds(delay_seconds) AS actual_departure_utc,
    scheduled_departure_local::DATE AS departure_date_local,
    hour(scheduled_departure_local)::INT AS departure_hour_local,
    isodow(scheduled_departure_local)::INT AS departure_dow_local,
    if(departure_dow_local > 5, 'weekend', 'weekday') AS day_type,
    CASE WHEN departure_hour_local IN (6, 7, 8) THEN 'morning peak'
         WHEN departure_hour_local IN range(9, 16) THEN 'off-peak day'
         WHEN departure_hour_local IN (16, 17, 18) THEN 'evening peak'
         ELSE 'off-peak night' END AS peak_window,
    (round(1e2 * delay_seconds / 60) / 100)::DECIMAL(12,2) AS delay_minutes,
    if(is_canceled, 6, 1 + len([s FOR s IN [60, 300, 900, 1800] IF s <= delay_seconds]))::INT
        AS delay_bucket_order,
    ['on time', '1-5 min', '5-15 min', '15-30 min', '30+ min', 'cancelled'][delay_bucket_order]
        AS delay_bucket,
    if(is_canceled, NULL, delay_seconds < 120) AS is_on_time_2min,
    if(is_canceled, NULL, delay_seconds < 360) AS is_on_time_6min,
    delay_seconds::BIGINT - delay_first_seen_s AS delay_growth_s,
    coalesce(platform_code, 'unknown') AS platform_label,
    if(is_canceled, NULL, delay_seconds) AS running_delay,
    is_on_time_2min::INT AS within_2,
    is_on_time_6min::INT AS within_6
FROM departure_records
