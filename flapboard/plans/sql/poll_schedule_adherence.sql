WITH runs AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, started_utc) AS slot
    FROM ingestion_runs WHERE trigger_source = 'timer'
), quarters AS (
    SELECT slot, timezone('Europe/Brussels', timezone('UTC', slot)) AS wall
    FROM (SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTES)) AS slot
          FROM runs)
), outcomes AS (
    SELECT station_id, wall::DATE AS date_local, slot, bool_or(status = 'success') AS is_loaded
    FROM (FROM stations, quarters) LEFT JOIN runs USING (station_id, slot)
    WHERE is_hub AND isodow(wall) <= 5 AND hour(wall) IN (6, 7, 8, 9, 16, 17, 18, 19)
    GROUP BY ALL
), spells AS (
    SELECT *, count(*) FILTER (is_loaded) OVER (PARTITION BY station_id, date_local ORDER BY slot)
        AS spell
    FROM outcomes
), gaps AS (
    SELECT *, count(*) FILTER (is_loaded IS NOT TRUE)
        OVER (PARTITION BY station_id, date_local, spell) AS gap
    FROM spells
)
SELECT station_id, date_local, count(*)::INT AS slots_due,
    count(*) FILTER (is_loaded)::INT AS slots_loaded,
    count(*) FILTER (NOT is_loaded)::INT AS slots_failed,
    count(*) FILTER (is_loaded IS NULL)::INT AS slots_missed,
    max(gap)::INT AS longest_gap_slots
FROM gaps
GROUP BY station_id, date_local
