-- The outcome of the strict count for each date of March 2024.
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
), counts AS (
    SELECT dt, bool_or(is_bad) AS has_bad_lines,
        count(*) FILTER (is_paid_user) AS paid,
        count(*) FILTER (NOT is_paid_user) AS free
    FROM (SELECT DISTINCT dt, is_bad, user_pseudo_id FROM log)
    LEFT JOIN app_users USING (user_pseudo_id)
    GROUP BY dt
)
SELECT dt,
    CASE has_bad_lines WHEN true THEN 'bad_lines' WHEN false THEN 'done' ELSE 'no_files' END
        AS status,
    if(status = 'done', 1, 2) AS attempts,
    if(status = 'done', paid, NULL) AS paid_users,
    if(status = 'done', free, NULL) AS free_to_play_users
FROM (SELECT DATE '2024-03-01' + range::INT AS dt FROM range(31)) LEFT JOIN counts USING (dt)
