SELECT *, departure_date_local AS date_key, departure_hour_local AS hour_of_day
FROM {{departures_wide}}
