-- The user rows of one day's ids, per known flag.
WITH log AS (
    SELECT *,
        CASE WHEN regexp_full_match(folder, '[0-9]{8}') AND folder >= '0001'
            THEN try_strptime(folder, '%Y%m%d')::DATE END AS dt,
        CASE WHEN json_valid(line) THEN json_type(line) <> 'OBJECT' ELSE true END AS is_bad,
        CASE WHEN is_bad THEN NULL
            WHEN json_type(line, '$.user_pseudo_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN line ->> '$.user_pseudo_id' END AS user_pseudo_id
    FROM event_lines
    WHERE ends_with(file_name, '.json.gz') AND folder = '20240316'
)
SELECT '2024-03-16' AS dt, is_paid_user, count(*) AS users
FROM app_users
WHERE is_paid_user IS NOT NULL AND user_pseudo_id IN (SELECT user_pseudo_id FROM log)
GROUP BY is_paid_user
