-- The user rows of the ids seen in the 1, 7 and 30 days that end with each day.
WITH windows AS (
    SELECT dt, unnest([1, 7, 30]) AS window_days FROM (SELECT DISTINCT dt FROM work_events)
), members AS (
    SELECT DISTINCT windows.*, user_pseudo_id
    FROM windows JOIN (SELECT DISTINCT dt, user_pseudo_id FROM work_events) AS visits
        ON visits.dt <= windows.dt AND visits.dt > windows.dt - window_days
)
SELECT dt, window_days,
    count(*) FILTER (is_paid_user) AS paid_users,
    count(*) FILTER (NOT is_paid_user) AS free_to_play_users
FROM members LEFT JOIN app_users USING (user_pseudo_id)
GROUP BY dt, window_days
