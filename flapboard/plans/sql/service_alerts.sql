WITH alerts AS (
    SELECT *, unnest(if(json_type(entry, '$.alerts.alert') = 'OBJECT',
        [json_extract(entry, '$.alerts.alert')], json_extract(entry, '$.alerts.alert[*]'))) AS alert
    FROM {{board_entries}}
    WHERE is_usable
)
SELECT station_id,
    nullif(trim(alert ->> '$.header', blanks), '') AS header,
    nullif(trim(alert ->> '$.description', blanks), '') AS description,
    count(DISTINCT (vehicle_id, scheduled_departure_utc)) AS departures,
    count(DISTINCT run_id) AS polls,
    min(started_utc) AS first_seen_utc, max(started_utc) AS last_seen_utc
FROM alerts
WHERE coalesce(header, description) IS NOT NULL
GROUP BY 1, 2, 3
