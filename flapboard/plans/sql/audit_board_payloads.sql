WITH counts AS (
    SELECT run_id,
        count(*) AS returned,
        count(*) FILTER (is_usable) AS usable,
        count(DISTINCT (vehicle_id, scheduled_departure_utc)) FILTER (is_usable) AS kept,
        count(*) FILTER (json_extract(entry, '$.alerts')::VARCHAR
            NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}')) AS alerts
    FROM {{board_entries}}
    GROUP BY run_id
), polls AS (
    SELECT *,
        TRY_CAST(regexp_extract(trim(document ->> '$.timestamp', {{white_space}}), '^[+-]?\d+$')
            AS BIGINT) AS second
    FROM {{board_documents}}
)
SELECT run_id, outcome, station_id,
    CASE WHEN outcome = 'ok' AND second BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(second * 1000000) END AS feed_timestamp_utc,
    coalesce(returned, 0)::INT AS departures_returned,
    coalesce(kept, 0)::INT AS departures_kept,
    coalesce(usable - kept, 0)::INT AS duplicates_dropped,
    coalesce(returned - usable, 0)::INT AS unusable_dropped,
    coalesce(alerts, 0)::INT AS alerts_seen
FROM polls LEFT JOIN counts USING (run_id)
