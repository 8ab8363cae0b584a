-- The hubs that get a cluster, with the profiles by which they are grouped.
SELECT station_id, count(*) AS trains_measured,
    avg((delay_seconds BETWEEN 60 AND 299)::INT) AS share_small,
    avg((delay_seconds BETWEEN 300 AND 899)::INT) AS share_medium,
    avg((delay_seconds >= 900)::INT) AS share_severe
FROM departure_records JOIN stations USING (station_id)
WHERE is_hub AND NOT is_canceled
GROUP BY station_id
HAVING count(*) >= 30
