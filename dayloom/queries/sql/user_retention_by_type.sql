-- Each day's users by type and by the day they were first seen.
WITH flags AS (
    SELECT user_pseudo_id, bool_and(coalesce(is_paid_user, false)) AS is_paid_user
    FROM app_users
    GROUP BY user_pseudo_id
), members AS (
    SELECT user_pseudo_id, is_paid_user, min(dt) AS first_dt
    FROM work_events JOIN flags USING (user_pseudo_id)
    GROUP BY ALL
), cohorts AS (
    SELECT first_dt, is_paid_user, count(*) AS cohort_users FROM members GROUP BY ALL
)
SELECT first_dt, is_paid_user, dt, (dt - first_dt)::INT AS days_since,
    count(DISTINCT user_pseudo_id) AS active_users, cohort_users
FROM work_events JOIN members USING (user_pseudo_id) JOIN cohorts USING (first_dt, is_paid_user)
GROUP BY ALL
