-- The top-level keys of the well-formed log lines.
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
SELECT key,
    key IN ('user_pseudo_id', 'event_timestamp', 'event_name', 'device', 'event_params') AS declared,
    count(*) AS lines, min(dt) AS first_dt, max(dt) AS last_dt
FROM (SELECT dt, unnest(list_distinct(json_keys(line))) AS key FROM log WHERE NOT is_bad)
GROUP BY key
