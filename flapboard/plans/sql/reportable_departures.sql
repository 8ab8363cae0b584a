-- The departures whose station, train and class are all known, with their attributes.
SELECT d.*, s.name AS station_name, s.standard_name AS station_standard_name,
    s.country_code AS station_country, s.latitude AS station_latitude,
    s.longitude AS station_longitude, s.is_hub AS station_is_hub,
    terminus.name AS destination_name, terminus.country_code AS destination_country,
    terminus.country_code <> 'BE' AS is_international,
    v.short_name AS vehicle_name, v.vehicle_number, v.type_code AS vehicle_type_code,
    t.label AS vehicle_type, v.service_line
FROM {{derived_departures}} d
JOIN stations s USING (station_id)
JOIN vehicles v USING (vehicle_id)
JOIN vehicle_types t USING (type_code)
LEFT JOIN stations terminus ON terminus.station_id = d.destination_station_id
