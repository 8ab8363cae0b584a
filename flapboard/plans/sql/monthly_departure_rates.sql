WITH records AS (
    SELECT station_id, scheduled_departure_local::DATE AS day,
        date_trunc('month', scheduled_departure_local)::TIMESTAMP AS month
    FROM departure_records
), grid AS (
    SELECT station_id,
        unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM records))
            AS month
    FROM (SELECT DISTINCT station_id FROM records)
)
SELECT station_id, strftime(month, '%Y-%m') AS year_month, count(day) AS departures,
    count(DISTINCT day) AS days_observed, dayofmonth(last_day(month))::INT AS days_in_month,
    departures / nullif(days_observed, 0) AS per_observed_day,
    departures / days_in_month AS per_calendar_day,
    departures - lag(departures) OVER (PARTITION BY station_id ORDER BY month)
        AS change_from_previous
FROM grid LEFT JOIN records USING (station_id, month)
GROUP BY station_id, month
