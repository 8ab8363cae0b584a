SELECT * EXCLUDE (departure_connection, running_delay, within_2, within_6)
FROM {{reportable_departures}}
