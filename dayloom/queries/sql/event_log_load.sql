-- Every log line that is a JSON object, typed.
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
SELECT dt, file_name, line_no, user_pseudo_id,
    CASE WHEN json_type(line, '$.event_timestamp') IN ('BIGINT', 'UBIGINT')
        THEN make_timestamp((line ->> '$.event_timestamp')::BIGINT) END AS event_timestamp,
    line ->> '$.event_name' AS event_name,
    from_json(line -> '$.device', '{"platform": "VARCHAR", "app_version": "VARCHAR"}') AS device,
    from_json(line -> '$.event_params', '[{"key": "VARCHAR", "value": "VARCHAR"}]') AS event_params
FROM log
WHERE NOT is_bad
