WITH requests AS (
    SELECT requested_station, nullif(trim(requested_station, {{white_space}}), '') AS token,
        count(DISTINCT run_id) AS runs
    FROM (SELECT requested_station, run_id FROM ingestion_runs
          UNION ALL SELECT requested_station, run_id FROM board_polls)
    GROUP BY requested_station
), folded AS (
    SELECT *, replace(lower(token), 'ß', 'ss') AS folded_token FROM requests
), hubs AS (
    SELECT *, replace(lower(name), 'ß', 'ss') AS folded_name FROM stations WHERE is_hub
)
SELECT requested_station,
    CASE WHEN token = station_id THEN 'id' WHEN token = uic_code THEN 'uic'
         WHEN station_id IS NOT NULL THEN 'name' ELSE 'none' END AS matched_by,
    station_id, name AS station_name, coalesce(station_id, token) AS poll_target, runs
FROM folded LEFT JOIN hubs ON token IN (station_id, uic_code) OR folded_token = folded_name
QUALIFY row_number() OVER (
    PARTITION BY requested_station
    ORDER BY token = station_id DESC, token = uic_code DESC, station_id) = 1
