SELECT name AS destination_name,
    count(*) FILTER (hour(scheduled_departure_local) < 12) AS morning,
    count(*) - morning AS afternoon,
    (round(1e2 * morning / nullif(afternoon, 0)) / 100)::DECIMAL(12,2) AS morning_ratio
FROM departure_records d JOIN stations s ON s.station_id = d.destination_station_id
GROUP BY name
HAVING count(*) >= 20
