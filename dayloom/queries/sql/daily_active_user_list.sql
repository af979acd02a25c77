-- The user rows of each day's ids.
SELECT dt, user_pseudo_id, is_paid_user
FROM (SELECT DISTINCT dt, user_pseudo_id FROM work_events) JOIN app_users USING (user_pseudo_id)
