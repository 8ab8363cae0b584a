SELECT * EXCLUDE (found_in, place)
FROM {{station_descriptions}}
WHERE found_in = 'catalogue'
QUALIFY place = max(place) OVER (PARTITION BY run_id, station_id)
