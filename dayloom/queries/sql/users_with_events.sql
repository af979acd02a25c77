-- The user rows whose id has an event.
SELECT user_pseudo_id, is_paid_user
FROM app_users
WHERE user_pseudo_id IN (SELECT user_pseudo_id FROM work_events)
