-- Each poll with the reason why it cannot be loaded, or null, and whether it is still pending.
SELECT *,
    CASE WHEN outcome <> 'ok' THEN outcome
         WHEN run_id IN (SELECT run_id FROM {{parse_board_departures}}
                         WHERE delay_seconds NOT BETWEEN -3600 AND 172800) THEN 'delay_range'
    END AS reason,
    run_id NOT IN (SELECT run_id FROM ingestion_runs WHERE status = 'success') AS is_pending
FROM {{board_documents}}
