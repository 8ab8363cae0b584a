SELECT service_date FROM service_dates
INTERSECT
SELECT scheduled_departure_local::DATE FROM departure_records
