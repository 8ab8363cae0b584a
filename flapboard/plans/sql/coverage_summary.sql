SELECT 0 AS place, NULL::VARCHAR AS station_name, scheduled, observed, silent_candidates,
    coverage_pct
FROM {{schedule_coverage_kpis}}
UNION ALL
SELECT row_number() OVER (ORDER BY scheduled DESC, station_name)::INT AS place, station_name,
    scheduled, observed, unseen_while_watching, coverage_pct
FROM {{coverage_by_station}}
QUALIFY place <= 5
