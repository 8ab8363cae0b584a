WITH old AS (
    SELECT DISTINCT ON (station_id, service_date, train_number, scheduled_departure_local)
        station_id, service_date, train_number, gtfs_trip_id AS trip,
        scheduled_departure_local AS departure, planned_platform AS platform
    FROM scheduled_departures SEMI JOIN service_dates USING (service_date)
    ORDER BY planned_platform NULLS FIRST, gtfs_trip_id NULLS FIRST
), new AS (
    -- The calls are dated as for a load, on the schedule's dates in place of the observed ones.
    WITH departure_records AS (
        SELECT DISTINCT service_date AS scheduled_departure_local FROM scheduled_departures
    )
    SELECT station_id, service_date, train_number, trip_id, scheduled_departure_local,
        nullif(platform_code, '')
    FROM {{dated_calls}}
    WHERE fate = 'loaded'
), calls AS (
    -- A call whose time both timetables have is paired by that time, and no other is.
    SELECT *,
        if(count(*) OVER (PARTITION BY station_id, service_date, train_number, departure) = 2,
            departure, NULL) AS shared_time,
        if(shared_time IS NULL AND train_number IS NULL, trip, NULL) AS pairing_trip
    FROM (SELECT 'old' AS side, * FROM old UNION ALL SELECT 'new', * FROM new)
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY side, station_id, service_date, train_number, shared_time, pairing_trip
        ORDER BY departure) AS turn
    FROM calls
), pairs AS (
    SELECT station_id, service_date, train_number,
        max(departure) FILTER (side = 'old') AS old_departure_local,
        max(departure) FILTER (side = 'new') AS new_departure_local,
        max(platform) FILTER (side = 'old') AS old_platform,
        max(platform) FILTER (side = 'new') AS new_platform
    FROM numbered
    GROUP BY station_id, service_date, train_number, shared_time, pairing_trip, turn
)
SELECT *,
    CASE WHEN old_departure_local IS NULL THEN 'added'
         WHEN new_departure_local IS NULL THEN 'withdrawn'
         WHEN old_departure_local <> new_departure_local THEN 'retimed'
         WHEN old_platform IS DISTINCT FROM new_platform THEN 'other platform' END AS change
FROM pairs
WHERE change IS NOT NULL
