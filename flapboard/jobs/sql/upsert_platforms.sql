WITH offers AS (
    SELECT station_id, platform_code, min(started_utc) AS earliest, max(started_utc) AS latest
    FROM {{board_entries}}
    WHERE is_usable AND platform_code IS NOT NULL
    GROUP BY 1, 2
)
SELECT station_id, platform_code, coalesce(first_seen_utc, earliest) AS first_seen_utc,
    greatest(last_seen_utc, latest) AS last_seen_utc
FROM platforms FULL JOIN offers USING (station_id, platform_code)
