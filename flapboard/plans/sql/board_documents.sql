-- Each poll once, with its payload as JSON and its outcome.
WITH polls AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
    FROM board_polls
), identified AS (
    SELECT *, left(nullif(trim(document ->> '$.stationinfo.id', {{white_space}}), ''), 24) AS named
    FROM polls
)
SELECT *,
    CASE WHEN api_status_code IS DISTINCT FROM 200 THEN 'http_error'
         WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
         WHEN named IS NULL THEN 'no_station'
         ELSE 'ok' END AS outcome,
    CASE WHEN api_status_code = 200 THEN named END AS station_id
FROM identified
