WITH stored AS (
    SELECT first_seen_run_id AS run_id, count(*) AS records FROM departure_records GROUP BY 1
)
SELECT run_id, status, rows_inserted::BIGINT AS logged_inserted,
    coalesce(records, 0) AS stored_inserted,
    stored_inserted - coalesce(rows_inserted, 0) AS difference,
    CASE WHEN status IS NULL THEN 'not logged' WHEN difference < 0 THEN 'rows missing'
         ELSE 'rows unaccounted' END AS finding
FROM ingestion_runs FULL JOIN stored USING (run_id)
WHERE difference <> 0
