-- User rows per flag and Tokyo day of the event, for events received at most three days later.
WITH visits AS (
    SELECT DISTINCT (event_timestamp + INTERVAL 9 HOUR)::DATE AS event_day, user_pseudo_id
    FROM work_events
    WHERE dt - event_day BETWEEN 0 AND 3
)
SELECT event_day, is_paid_user, count(*) AS users
FROM visits JOIN app_users USING (user_pseudo_id)
WHERE is_paid_user IS NOT NULL
GROUP BY ALL
