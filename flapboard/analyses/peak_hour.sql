-- When is the network busiest, once the polling schedule is taken out?
SELECT * FROM busiest_hours ORDER BY day_type, rank_in_day_type, hour_local;

-- Do all stations peak at the same time?
SELECT * FROM station_peak_hours ORDER BY departures_per_day DESC, station_id, hour_local;

-- Is the busiest hour also the most delayed?
SELECT * FROM busiest_vs_worst_hour ORDER BY metric;
