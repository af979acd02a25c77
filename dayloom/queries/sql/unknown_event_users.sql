-- The activity of the ids that the user table lacks.
SELECT user_pseudo_id, count(*) AS events, count(DISTINCT dt) AS active_days,
    min(dt) AS first_dt, max(dt) AS last_dt
FROM work_events ANTI JOIN app_users USING (user_pseudo_id)
WHERE user_pseudo_id IS NOT NULL
GROUP BY user_pseudo_id
