-- Where do most trains go?
SELECT * FROM top_destinations ORDER BY scope, departures DESC, destination_name;

-- Does the network change shape between morning and afternoon?
SELECT * FROM destination_morning_ratio ORDER BY morning_ratio DESC, destination_name;

-- Which hubs are most reliable, when cancellations count against them?
SELECT * FROM hub_leaderboard ORDER BY reliability_rank, station_id;

-- Which classes of service run late?
SELECT * FROM service_class_performance ORDER BY avg_delay_seconds DESC, type_code;
