WITH moments AS (
    SELECT user_pseudo_id, event_timestamp, count(*) AS events,
           lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS before
    FROM work_events
    WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY user_pseudo_id, event_timestamp
), numbered AS (
    SELECT *,
           count(*) FILTER (WHERE before IS NULL OR event_timestamp > before + INTERVAL 30 MINUTE)
               OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS session_no
    FROM moments
), flags AS (
    SELECT user_pseudo_id, bool_and(coalesce(is_paid_user, false)) AS is_paid_user
    FROM app_users
    GROUP BY user_pseudo_id
)
SELECT user_pseudo_id, session_no, is_paid_user, min(event_timestamp) AS started_at,
       max(event_timestamp) AS ended_at, sum(events)::BIGINT AS events
FROM numbered LEFT JOIN flags USING (user_pseudo_id)
GROUP BY user_pseudo_id, session_no, is_paid_user
