SELECT * FROM {{vehicle_type_performance}} WHERE departures >= 20
