WITH reloaded AS {{load_timetable_baseline}}
SELECT * FROM (
    WITH scheduled_departures AS (SELECT *, row_number() OVER () AS schedule_id FROM reloaded)
    SELECT * FROM {{coverage_summary}}
)
