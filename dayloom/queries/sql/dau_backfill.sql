-- The paid and free user rows of the ids of every logged day.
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
SELECT dt,
    count(*) FILTER (is_paid_user) AS paid_users,
    count(*) FILTER (NOT is_paid_user) AS free_to_play_users
FROM (SELECT DISTINCT dt, user_pseudo_id FROM log) LEFT JOIN app_users USING (user_pseudo_id)
GROUP BY dt
