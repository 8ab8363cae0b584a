-- The departures at known stations.
SELECT d.*, s.name AS station_name, s.is_hub AS station_is_hub
FROM {{derived_departures}} d JOIN stations s USING (station_id)
