WITH days AS (
    SELECT unnest(generate_series(
        make_date(least(2026, year(min(scheduled_departure_local))), 1, 1),
        make_date(greatest(2027, year(max(scheduled_departure_local))), 12, 31),
        INTERVAL 1 DAY))::DATE AS date_key
    FROM departure_records
)
SELECT date_key, year(date_key)::INT AS year_number, quarter(date_key)::INT AS quarter_number,
    month(date_key)::INT AS month_number, day(date_key)::INT AS day_of_month,
    isodow(date_key)::INT AS day_of_week_iso, week(date_key)::INT AS iso_week,
    monthname(date_key) AS month_name, month_name[:3] AS month_short,
    dayname(date_key) AS day_name, day_name[:3] AS day_short,
    strftime(date_key, '%Y-%m') AS year_month, strftime(date_key, '%Y%m')::INT AS year_month_sort,
    day_of_week_iso > 5 AS is_weekend, NOT is_weekend AS is_capture_day
FROM days
