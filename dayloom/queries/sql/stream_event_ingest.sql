-- The events, malformed lines and distinct ids of each log file.
WITH log AS (
    SELECT *,
        CASE WHEN regexp_full_match(folder, '[0-9]{8}') AND folder >= '0001'
            THEN try_strptime(folder, '%Y%m%d')::DATE END AS dt,
        CASE WHEN json_valid(line) THEN json_type(line) <> 'OBJECT' ELSE true END AS is_bad,
        CASE WHEN is_bad THEN NULL
            WHEN json_type(line, '$.user_pseudo_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN line ->> '$.user_pseudo_id' END AS user_pseudo_id
    FROM event_lines
    WHERE ends_with(file_name, '.json.gz') AND dt IS NOT NULL
)
SELECT dt, file_name,
    count(*) FILTER (NOT is_bad) AS events,
    count(*) FILTER (is_bad) AS quarantined,
    count(DISTINCT user_pseudo_id) AS user_ids
FROM log
GROUP BY dt, file_name
