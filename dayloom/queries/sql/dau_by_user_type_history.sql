-- The user rows of each day's ids, per known flag.
SELECT dt::VARCHAR AS dt, is_paid_user, count(*) AS users
FROM (SELECT DISTINCT dt, user_pseudo_id FROM work_events) JOIN app_users USING (user_pseudo_id)
WHERE is_paid_user IS NOT NULL
GROUP BY ALL
