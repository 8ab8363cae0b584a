-- Every description of a station in the catalogue pulls and on the boards, typed.
WITH pulls AS (
    SELECT DISTINCT run_id, started_utc,
        json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.station[*]') AS infos
    FROM catalogue_pulls
), infos AS (
    SELECT 'catalogue' AS found_in, run_id, started_utc,
        generate_subscripts(infos, 1) AS place, unnest(infos) AS info
    FROM pulls
    UNION ALL
    SELECT 'board', run_id, started_utc, 0, json_extract(document, '$.stationinfo')
    FROM {{board_documents}} WHERE outcome = 'ok'
    UNION ALL
    SELECT 'board', run_id, started_utc, place, json_extract(entry, '$.stationinfo')
    FROM {{board_entries}} WHERE is_usable
), texts AS (
    SELECT *,
        left(nullif(trim(info ->> '$.id', blanks), ''), 24) AS station_id,
        left(nullif(trim(info ->> '$.name', blanks), ''), 120) AS given_name,
        left(nullif(trim(info ->> '$.standardname', blanks), ''), 120) AS standard_name,
        left(nullif(trim(info ->> '$."@id"', blanks), ''), 200) AS source_url,
        trim(info ->> '$.locationY', blanks) AS y,
        trim(info ->> '$.locationX', blanks) AS x,
        trim(string_split(station_id, '.')[-1], blanks) AS tail
    FROM (SELECT *, {{white_space}} AS blanks FROM infos)
)
SELECT found_in, place, run_id, station_id,
    CASE WHEN tail = '' THEN '' ELSE lpad(tail, 9, '0') END AS uic_code,
    coalesce(MAP {
        '88': 'BE', '84': 'NL', '80': 'DE', '87': 'FR', '82': 'LU', '85': 'CH', '83': 'IT',
        '81': 'AT', '70': 'GB', '54': 'CZ', '78': 'HR', '79': 'SI', '76': 'NO', '74': 'SE',
        '86': 'DK', '71': 'ES', '94': 'PT', '75': 'TR', '72': 'RS'
    }[uic_code[3:4]], 'XX') AS country_code,
    coalesce(given_name, standard_name, station_id) AS name,
    standard_name,
    CASE WHEN TRY_CAST(y AS DOUBLE) <> 0 THEN TRY_CAST(y AS DECIMAL(9,6)) END AS latitude,
    CASE WHEN TRY_CAST(x AS DOUBLE) <> 0 THEN TRY_CAST(x AS DECIMAL(9,6)) END AS longitude,
    source_url,
    started_utc AS seen_utc
FROM texts
WHERE station_id IS NOT NULL
