-- Do announced delays grow, hold or recover?
SELECT * FROM delay_trajectories ORDER BY departures DESC, trajectory;

-- Which delays grew most, and how much notice did travellers have?
SELECT * FROM worst_deteriorations ORDER BY growth_min DESC, record_id;

-- On which days were stations disrupted?
SELECT * FROM disruption_days ORDER BY cancellations DESC, station_name, departure_date_local;

-- Which services are late day after day?
SELECT * FROM repeat_offenders ORDER BY avg_delay_s DESC, vehicle_name, station_name;

-- Are crowded trains later?
SELECT * FROM occupancy_vs_delay ORDER BY departures DESC, occupancy;
