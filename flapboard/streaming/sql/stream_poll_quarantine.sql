SELECT run_id, reason, requested_station, started_utc, api_status_code, payload
FROM {{poll_verdicts}}
WHERE reason IS NOT NULL
