WITH staged AS (
    SELECT *,
        bool_or(delay_seconds NOT BETWEEN -3600 AND 172800) OVER (PARTITION BY run_id) AS rejected
    FROM (SELECT DISTINCT * FROM staged_departures)
), actions AS (
    SELECT run_id, rejected,
        CASE WHEN rejected THEN 'none'
             WHEN last_seen_run_id >= run_id THEN 'replay'
             WHEN record_id IS NULL AND run_id = min(run_id) OVER (
                 PARTITION BY station_id, vehicle_id, scheduled_departure_utc, rejected)
             THEN 'insert'
             ELSE 'update' END AS action
    FROM staged LEFT JOIN departure_records USING (station_id, vehicle_id, scheduled_departure_utc)
)
SELECT run_id, rejected, count(*) AS rows_staged,
    count(*) FILTER (action = 'insert') AS rows_inserted,
    count(*) FILTER (action = 'update') AS rows_updated,
    count(*) FILTER (action = 'replay') AS rows_replayed
FROM actions
GROUP BY run_id, rejected
