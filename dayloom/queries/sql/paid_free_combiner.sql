-- The events of paid and of free users, per day and overall.
WITH flags AS (
    SELECT user_pseudo_id, bool_and(coalesce(is_paid_user, false)) AS is_paid_user
    FROM app_users
    GROUP BY user_pseudo_id
)
SELECT coalesce(dt::VARCHAR, 'all') AS scope,
    count(*) FILTER (is_paid_user) AS paid_events,
    count(*) FILTER (NOT is_paid_user) AS free_events
FROM work_events JOIN flags USING (user_pseudo_id)
GROUP BY ROLLUP (dt)
