WITH listed AS (
    SELECT *, unnest([
        'all', if(is_canceled, 'cancelled', NULL), if(delay_seconds >= 360, 'late', NULL)
    ]) AS selection
    FROM {{reportable_departures}}
)
SELECT selection, record_id, scheduled_departure_local, station_name, destination_name,
    platform_label, vehicle_name, vehicle_type, delay_minutes, delay_bucket, is_canceled,
    platform_is_normal, occupancy, observation_count, delay_growth_s, last_seen_utc
FROM listed
WHERE selection IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY selection ORDER BY scheduled_departure_local DESC, record_id DESC) <= 200
