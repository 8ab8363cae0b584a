WITH sides AS (
    SELECT 'warehouse' AS side, * FROM {{derived_departures}}
    UNION ALL BY NAME
    SELECT 'snapshot' AS side, * FROM {{reportable_departures}}
), totals AS (
    SELECT side, [
        count(record_id), avg(within_2), avg(within_6), avg(running_delay) / 60,
        sum(running_delay) / 60, count(*) FILTER (is_canceled),
        count(*) FILTER (NOT platform_is_normal)
    ] AS figures
    FROM (VALUES ('warehouse'), ('snapshot')) AS wanted(side) LEFT JOIN sides USING (side)
    GROUP BY side
), paired AS (
    SELECT unnest(['departures', 'on_time_2min', 'on_time_6min', 'mean_delay_min', 'delay_minutes',
                   'cancellations', 'platform_changes']) AS measure,
        unnest((SELECT figures FROM totals WHERE side = 'warehouse')) AS warehouse_value,
        unnest((SELECT figures FROM totals WHERE side = 'snapshot')) AS snapshot_value
)
SELECT *, warehouse_value IS NOT DISTINCT FROM snapshot_value
    OR coalesce(abs(warehouse_value - snapshot_value) < 0.00005, false) AS agrees
FROM paired
