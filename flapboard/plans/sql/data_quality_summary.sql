SELECT count(*) AS row_count,
    min(scheduled_departure_local) AS earliest_departure_local,
    max(scheduled_departure_local) AS latest_departure_local,
    count(DISTINCT scheduled_departure_local::DATE) AS distinct_dates,
    count(DISTINCT station_id) AS distinct_stations,
    count(*) - count(platform_code) AS platform_unknown,
    (round(1e4 * platform_unknown / nullif(row_count, 0)) / 100)::DECIMAL(5,2)
        AS pct_platform_unknown,
    count(*) - count(destination_station_id) AS destination_missing,
    count(*) - count(nullif(occupancy, 'unknown')) AS occupancy_unknown,
    (round(1e4 * occupancy_unknown / nullif(row_count, 0)) / 100)::DECIMAL(5,2)
        AS pct_occupancy_unknown,
    count(*) FILTER (observation_count = 1) AS observed_once,
    (round(1e2 * sum(observation_count) / row_count) / 100)::DECIMAL(12,2) AS avg_observations,
    count(*) FILTER (has_left) AS confirmed_departed
FROM departure_records
