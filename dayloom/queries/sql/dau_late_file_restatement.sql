-- Each day's counts without and with the lines that arrived after 17:00 UTC.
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
), timed AS (
    SELECT *, arrived_at > dt + INTERVAL 17 HOUR AS is_late FROM log
), visits AS (
    SELECT dt, user_pseudo_id, bool_or(NOT is_late) AS on_time FROM timed GROUP BY ALL
), lateness AS (
    SELECT dt, count(*) FILTER (is_late) AS late_lines FROM timed GROUP BY dt
)
SELECT dt, late_lines,
    count(*) FILTER (on_time AND is_paid_user) AS first_paid_users,
    count(*) FILTER (on_time AND NOT is_paid_user) AS first_free_users,
    count(*) FILTER (is_paid_user) AS paid_users,
    count(*) FILTER (NOT is_paid_user) AS free_to_play_users,
    first_paid_users <> paid_users OR first_free_users <> free_to_play_users AS restated
FROM lateness JOIN visits USING (dt) LEFT JOIN app_users USING (user_pseudo_id)
GROUP BY dt, late_lines
