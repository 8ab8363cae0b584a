-- Which platforms carry each station's load?
SELECT * FROM platform_pressure ORDER BY station_id, load_rank, platform_label;

-- Which stations ask most of each platform in use?
SELECT * FROM station_platform_comparison ORDER BY departures_per_platform DESC, station_id;

-- Which platforms are later than their load explains?
SELECT * FROM platform_rank_divergence ORDER BY rank_divergence DESC, station_id, platform_code;

-- Where and when is there no slack?
SELECT * FROM platform_hour_grid ORDER BY station_id, platform_label, hour_local;
