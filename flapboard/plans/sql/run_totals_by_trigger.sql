SELECT trigger_source, count(*) AS runs,
    sum(COLUMNS('rows_(inserted|updated|skipped)'))::BIGINT AS "rows_\1",
    count(*) FILTER (status = 'failed') AS failed_runs,
    (round(1e1 * sum(duration_ms) / count(duration_ms)) / 10)::DECIMAL(12,1) AS avg_duration_ms
FROM ingestion_runs
GROUP BY trigger_source
