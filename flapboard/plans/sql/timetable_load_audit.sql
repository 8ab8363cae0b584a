SELECT service_date, count(call_id) AS calls,
    count(*) FILTER (fate = 'no uic') AS skipped_no_uic,
    count(*) FILTER (fate = 'not a hub') AS skipped_not_a_hub,
    count(*) FILTER (fate = 'duplicate') AS duplicates_dropped,
    count(*) FILTER (fate = 'loaded') AS loaded,
    count(*) FILTER (fate = 'loaded' AND departure_secs >= 86400) AS after_midnight
FROM {{timetable_load_dates}} LEFT JOIN {{dated_calls}} USING (service_date)
GROUP BY service_date
