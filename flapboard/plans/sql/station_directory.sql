SELECT * FROM (
    SELECT station_id, name AS station_name, country_code, latitude, longitude, is_hub,
        latitude + longitude IS NOT NULL AS on_map,
        station_id IN (SELECT station_id FROM departure_records) AS is_origin
    FROM stations
)
WHERE on_map OR is_origin
